SELECT floor(temperature) AS bin_low, count(*) AS n_readings,
       count(*) FILTER (is_anomaly) AS n_anomalies, count(DISTINCT sensor_id) AS n_sensors
FROM stored_results
WHERE isfinite(temperature)
GROUP BY ALL
