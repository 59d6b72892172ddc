SELECT time_range, cutoff_s, count(sensor_id) AS n_readings,
       count(*) FILTER (is_anomaly) AS n_anomalies,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM range_cutoffs
LEFT JOIN dated_results ON cutoff_s IS NULL OR (epoch_s >= cutoff_s AND NOT isnan(epoch_s))
GROUP BY ALL
