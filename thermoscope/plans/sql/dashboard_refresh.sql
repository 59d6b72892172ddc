SELECT count(*) AS n_readings, count(*) FILTER (is_anomaly) AS n_anomalies,
       min(event_time) AS first_time, max(event_time) AS last_time,
       (SELECT count(DISTINCT sensor_id) FROM stored_results) AS n_sensor_options
FROM dated_results
WHERE epoch_s >= 1706659200 - 604800 AND NOT isnan(epoch_s)
