-- Passes between team-mates, each checked against every frame from giver to receiver.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH records AS (
    SELECT DISTINCT match_id, frame, period, possession_group, possession_trackable_object AS holder FROM timeframe
),
frames AS (
    SELECT match_id, frame, CASE WHEN COUNT(*) = 1 THEN MIN(period) END AS period,
           CASE WHEN COUNT(*) = 1 THEN MIN(possession_group) END AS possession_group,
           CASE WHEN COUNT(*) = 1 THEN MIN(holder) END AS holder
    FROM records
    GROUP BY match_id, frame
),
held AS (
    SELECT *, LEAD(frame) OVER w AS next_frame, LEAD(holder) OVER w AS next_holder
    FROM frames
    WHERE holder IS NOT NULL
    WINDOW w AS (PARTITION BY match_id ORDER BY frame)
)
SELECT match_id, possession_group, holder AS from_object, next_holder AS to_object, COUNT(*) AS n_passes
FROM held h
WHERE holder <> next_holder AND period IS NOT NULL AND possession_group IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM frames f
                  WHERE f.match_id = h.match_id AND f.frame BETWEEN h.frame AND h.next_frame
                    AND (f.period IS DISTINCT FROM h.period OR f.possession_group IS DISTINCT FROM h.possession_group))
GROUP BY ALL
