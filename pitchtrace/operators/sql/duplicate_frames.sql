-- Frame keys with several rows and their number of distinct rows.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT match_id, frame, SUM(n) AS n_rows, COUNT(*) AS n_distinct
FROM (SELECT *, COUNT(*) AS n FROM timeframe GROUP BY ALL)
GROUP BY match_id, frame
HAVING SUM(n) >= 2
