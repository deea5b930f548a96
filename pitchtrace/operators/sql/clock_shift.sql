-- Clock plus 120 s, and cut to whole seconds plus 300 s.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT match_id, frame, timestamp, CASE WHEN (cs + 12000) IS NOT NULL THEN printf('%02d:%02d:%02d.%02d', (cs + 12000) // 360000, ((cs + 12000) % 360000) // 6000, ((cs + 12000) % 6000) // 100, (cs + 12000) % 100) END AS plus_120,
       CASE WHEN (cs - cs % 100 + 30000) IS NOT NULL THEN printf('%02d:%02d:%02d.%02d', (cs - cs % 100 + 30000) // 360000, ((cs - cs % 100 + 30000) % 360000) // 6000, ((cs - cs % 100 + 30000) % 6000) // 100, (cs - cs % 100 + 30000) % 100) END AS plus_300
FROM (SELECT match_id, frame, timestamp, CASE WHEN regexp_full_match(timestamp, '[0-9]{2,}:[0-5][0-9]:[0-5][0-9][.][0-9]{2}') THEN ((CAST(split_part(timestamp, ':', 1) AS BIGINT) * 60 + CAST(split_part(timestamp, ':', 2) AS BIGINT)) * 60 + CAST(substr(split_part(timestamp, ':', 3), 1, 2) AS BIGINT)) * 100 + CAST(substr(split_part(timestamp, ':', 3), 4, 2) AS BIGINT) END AS cs FROM timeframe)
