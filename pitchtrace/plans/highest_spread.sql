-- Highest-spread two minutes per match, over the views trackable_object and timeframe.
-- Exact copies of a row are collapsed into a count before the self-join, and a pair
-- carries the product of the counts. Pair distances are summed as whole millionths,
-- so totals and ties are exact. A match's best bucket: largest total, nulls last,
-- lowest window_id.
WITH positions AS (
    SELECT match_id, frame, trackable_object, x, y, COUNT(*) AS copies
    FROM trackable_object
    WHERE trackable_object IS NOT NULL
    GROUP BY match_id, frame, trackable_object, x, y
),
pairs AS (
    SELECT a.match_id,
           a.frame,
           CAST(FLOOR(SQRT((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) * 1000000.0 + 0.5) AS BIGINT)
               * a.copies * b.copies AS distance_micros
    FROM positions a
    JOIN positions b
      ON a.match_id = b.match_id
     AND a.frame = b.frame
     AND a.trackable_object < b.trackable_object
),
buckets AS (
    SELECT match_id,
           CAST(FLOOR(frame / 1200) AS BIGINT) AS window_id,
           SUM(distance_micros) AS total_micros,
           MIN(frame) AS initial_frame,
           MAX(frame) AS final_frame
    FROM pairs
    GROUP BY match_id, CAST(FLOOR(frame / 1200) AS BIGINT)
),
ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY total_micros DESC NULLS LAST, window_id) AS rnk
    FROM buckets
),
best AS (
    SELECT * FROM ranked WHERE rnk = 1
),
clocks AS (
    SELECT DISTINCT match_id, frame, timestamp AS clock
    FROM timeframe
),
shifted AS (
    SELECT b.match_id,
           b.window_id,
           CAST(b.total_micros AS DOUBLE) / 1000000.0 AS max_distance,
           b.initial_frame,
           b.final_frame,
           c.clock AS initial_timestamp,
           CASE WHEN c.clock RLIKE '^[0-9]{2,}:[0-5][0-9]:[0-5][0-9][.][0-9]{2}\\z'
                THEN (TRY_CAST(substr(c.clock, -8, 2) AS INT) * 60 + TRY_CAST(substr(c.clock, -5, 2) AS INT) + 120) * 100
                     + TRY_CAST(substr(c.clock, -2, 2) AS INT)
           END AS end_centis,
           split_part(c.clock, ':', 1) AS hours,
           regexp_replace(split_part(c.clock, ':', 1), '9+$', '') AS kept_hours
    FROM best b
    LEFT JOIN clocks c
      ON c.match_id = b.match_id
     AND c.frame = b.initial_frame
)
SELECT match_id,
       window_id,
       max_distance,
       initial_frame,
       final_frame,
       initial_timestamp,
       CASE WHEN end_centis IS NOT NULL
            THEN concat(
                regexp_replace(
                    CASE WHEN end_centis < 360000 THEN hours
                         ELSE concat(CASE WHEN kept_hours = '' THEN '1'
                                          ELSE concat(left(kept_hours, length(kept_hours) - 1),
                                                      TRY_CAST(right(kept_hours, 1) AS INT) + 1) END,
                                     repeat('0', length(hours) - length(kept_hours)))
                    END, '^0+(?=[0-9]{2})', ''),
                format_string(':%02d:%02d.%02d',
                              CAST(FLOOR((end_centis % 360000) / 6000) AS INT),
                              CAST(FLOOR((end_centis % 6000) / 100) AS INT),
                              end_centis % 100))
       END AS final_timestamp
FROM shifted
ORDER BY match_id, window_id, initial_timestamp
