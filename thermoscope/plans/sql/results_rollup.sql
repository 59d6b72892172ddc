SELECT ['sensor_day', 'sensor', 'day', 'total'][grouping(sensor_id, event_date) + 1] AS grain,
       sensor_id, event_date, count(*) AS n_readings, count(*) FILTER (is_anomaly) AS n_anomalies,
       n_anomalies / n_readings AS anomaly_rate, min(measured) AS min_temperature,
       avg(measured) AS mean_temperature, max(measured) AS max_temperature
FROM timed_results
GROUP BY CUBE (sensor_id, event_date)
HAVING count(*) > 0
