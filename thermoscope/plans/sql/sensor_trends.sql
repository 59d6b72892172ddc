WITH levels AS (
    SELECT sensor_id, event_date, median(measured) AS level, count(*) AS n_readings
    FROM timed_results
    WHERE measured IS NOT NULL
    GROUP BY ALL
),
slopes AS (
    SELECT a.sensor_id, median((b.level - a.level) / (b.event_date - a.event_date)) AS slope
    FROM levels a
    JOIN levels b ON a.sensor_id = b.sensor_id AND a.event_date < b.event_date
    GROUP BY ALL
)
SELECT sensor_id, sum(n_readings)::BIGINT AS n_readings, count(*) AS n_days,
       if(abs(slope) <= 1e-9, 0, slope) AS slope_per_day
FROM levels
LEFT JOIN slopes USING (sensor_id)
GROUP BY sensor_id, slope
