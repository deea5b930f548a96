-- Self-join of the raw rows on match and frame, equal pairs counted.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT a.match_id, a.frame, a.trackable_object AS object_a, b.trackable_object AS object_b,
       SQRT((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance, COUNT(*) AS weight
FROM trackable_object a
JOIN trackable_object b ON a.match_id = b.match_id AND a.frame = b.frame AND a.trackable_object < b.trackable_object
GROUP BY a.match_id, a.frame, a.trackable_object, b.trackable_object, a.x, a.y, b.x, b.y
