WITH compared AS (
    SELECT m.sensor_id, s.sensor_id IS NOT NULL AS found,
           m.temperature IS NOT DISTINCT FROM
               CASE WHEN isfinite(s.temperature) THEN s.temperature END AS same
    FROM winning_messages m
    LEFT JOIN stored_results s ON s.sensor_id = m.sensor_id AND s.epoch_s = m.epoch_s
)
SELECT sensor_id, count(*) AS n_logged, count(*) FILTER (NOT found) AS n_missing,
       count(*) FILTER (found AND NOT same) AS n_different,
       count(*) FILTER (found AND same) AS n_equal
FROM compared
GROUP BY sensor_id
