-- Observations without a height.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT * FROM trackable_object WHERE z IS NULL
