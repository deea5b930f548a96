-- Runs of consecutive frame records with the same non-null possession group.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH records AS (
    SELECT match_id, frame, possession_group AS grp FROM timeframe
),
flagged AS (
    SELECT *,
           CASE WHEN LAG(frame) OVER w IS NULL OR grp IS DISTINCT FROM LAG(grp) OVER w THEN 1 ELSE 0 END AS starts
    FROM records
    WINDOW w AS (PARTITION BY match_id ORDER BY frame, grp NULLS FIRST)
),
runs AS (
    SELECT *, SUM(starts) OVER (PARTITION BY match_id ORDER BY frame, grp NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged
)
SELECT match_id, MAX(grp) AS possession_group, MIN(frame) AS first_frame, MAX(frame) AS last_frame,
       COUNT(*) AS n_records, (MAX(frame) - MIN(frame) + 1) / 10.0 AS seconds
FROM runs
GROUP BY match_id, run
HAVING MAX(grp) IS NOT NULL
