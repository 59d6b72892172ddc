SELECT sensor_id, make_timestamp(minute_no * 60000000) AS window_start, count(*) AS n_readings,
       count(*) FILTER (is_anomaly) AS n_anomalies
FROM (SELECT *, floor(epoch_s / 60)::BIGINT - unnest(range(5)) AS minute_no FROM timed_results)
GROUP BY ALL
HAVING n_readings >= 5 AND 2 * n_anomalies >= n_readings
