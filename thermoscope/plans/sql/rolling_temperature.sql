SELECT sensor_id, epoch_s, count(*) OVER recent AS n_readings,
       count(*) FILTER (is_anomaly) OVER recent AS n_anomalies,
       avg(measured) OVER recent AS mean_temperature, max(measured) OVER recent AS max_temperature
FROM timed_results
WINDOW recent AS (PARTITION BY sensor_id ORDER BY epoch_s RANGE 300 PRECEDING)
