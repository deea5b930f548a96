-- The observation table itself.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT * FROM trackable_object
