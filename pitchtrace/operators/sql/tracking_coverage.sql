-- Per match: frame records, distinct frames, frames with objects and observations.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH frame_side AS (
    SELECT match_id, COUNT(*) AS n_frame_records, COUNT(DISTINCT frame) AS n_frames,
           MIN(frame) AS first_frame, MAX(frame) AS last_frame
    FROM timeframe GROUP BY match_id
),
object_side AS (
    SELECT match_id, COUNT(DISTINCT frame) AS n_frames_with_objects, COUNT(*) AS n_observations
    FROM trackable_object GROUP BY match_id
)
SELECT COALESCE(f.match_id, o.match_id) AS match_id,
       COALESCE(f.n_frame_records, 0) AS n_frame_records,
       COALESCE(f.n_frames, 0) AS n_frames,
       COALESCE(o.n_frames_with_objects, 0) AS n_frames_with_objects,
       COALESCE(o.n_observations, 0) AS n_observations,
       CAST(o.n_observations AS DOUBLE) / o.n_frames_with_objects AS objects_per_frame,
       f.first_frame, f.last_frame
FROM frame_side f
FULL OUTER JOIN object_side o ON f.match_id = o.match_id
