-- Changes that corrected matches bring to the stored observations.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH old AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id, frame, track_id ORDER BY trackable_object NULLS LAST, x NULLS LAST, y NULLS LAST, z NULLS LAST) = 1
),
new AS (
    SELECT * FROM match_corrections
    QUALIFY row_number() OVER (PARTITION BY match_id, frame, track_id ORDER BY trackable_object NULLS LAST, x NULLS LAST, y NULLS LAST, z NULLS LAST) = 1
),
both_versions AS (
    SELECT coalesce(o.match_id, n.match_id) AS match_id, o.match_id IS NULL AS added, n.match_id IS NULL AS removed,
           o.match_id IS NOT NULL AND n.match_id IS NOT NULL AS kept, o.trackable_object AS o1, n.trackable_object AS o2,
           o.x AS x1, n.x AS x2, o.y AS y1, n.y AS y2, o.z AS z1, n.z AS z2
    FROM (SELECT * FROM old WHERE match_id IN (SELECT match_id FROM match_corrections)) o
    FULL JOIN new n ON o.match_id = n.match_id AND o.frame = n.frame AND o.track_id = n.track_id
)
SELECT match_id, count(*) FILTER (removed) AS n_removed, count(*) FILTER (added) AS n_added,
       count(*) FILTER (kept AND (o1, x1, y1, z1) IS NOT DISTINCT FROM (o2, x2, y2, z2)) AS n_same,
       count(*) FILTER (kept AND o1 IS NULL AND o2 IS NOT NULL) AS n_identified,
       count(*) FILTER (kept AND o1 IS NOT NULL AND o1 IS DISTINCT FROM o2) AS n_reassigned,
       count(*) FILTER (kept AND (x1, y1) IS DISTINCT FROM (x2, y2)) AS n_moved,
       avg(sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2)) FILTER (kept AND (x1, y1) IS DISTINCT FROM (x2, y2)) AS mean_shift
FROM both_versions GROUP BY match_id
