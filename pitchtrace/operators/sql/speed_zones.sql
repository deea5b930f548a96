-- Steps, seconds and distance per player and speed band (step distance over frame gap / 10).
-- DuckDB dialect, over the input tables registered as views under their names.
WITH steps AS (
    SELECT match_id, trackable_object, frame - LAG(frame) OVER w AS gap, SQRT((x - LAG(x) OVER w) * (x - LAG(x) OVER w) + (y - LAG(y) OVER w) * (y - LAG(y) OVER w)) AS step
    FROM trackable_object
    WHERE z IS NULL AND trackable_object IS NOT NULL
    WINDOW w AS (PARTITION BY match_id, trackable_object ORDER BY frame ASC NULLS FIRST, track_id ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST)
),
speeds AS (
    SELECT *, step / (gap / 10.0) AS speed FROM steps WHERE step IS NOT NULL AND gap > 0
)
SELECT match_id, trackable_object,
       CASE WHEN speed >= 7.0 THEN 'sprinting' WHEN speed >= 5.5 THEN 'high_speed'
            WHEN speed >= 4.0 THEN 'running' WHEN speed >= 2.0 THEN 'jogging'
            WHEN speed >= 0.2 THEN 'walking' WHEN speed >= 0.0 THEN 'standing' END AS zone,
       COUNT(*) AS n_steps, SUM(gap) / 10.0 AS seconds, SUM(step) AS distance
FROM speeds
GROUP BY ALL
