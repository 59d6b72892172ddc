SELECT count(*) AS n_readings, count(*) FILTER (is_anomaly) AS n_anomalies,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM dated_results
WHERE epoch_s >= 1706659200 - 2592000 AND NOT isnan(epoch_s)
  AND sensor_id IN ('sensor_1', 'sensor_2', 'sensor_10')
  AND temperature > 30 AND NOT isnan(temperature)
  AND is_anomaly
