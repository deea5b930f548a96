-- Observations left-joined to their frame rows.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT o.frame, o.match_id, o.track_id, o.trackable_object, o.x, o.y, o.z,
       t.timestamp, t.period, t.possession_group, t.possession_trackable_object,
       t.a, t.b, t.c, t.d, t.e, t.f, t.g, t.h
FROM trackable_object o
LEFT JOIN timeframe t ON o.match_id = t.match_id AND o.frame = t.frame
