SELECT sensor_id, make_timestamp(floor(epoch_s / 60)::BIGINT * 60000000) AS window_start,
       count(*) AS n_readings, count(*) FILTER (is_anomaly) AS n_anomalies,
       avg(temperature) AS mean_temperature, max(temperature) AS max_temperature
FROM judged_messages
WHERE detector = 'current'
GROUP BY ALL
