SELECT row_number() OVER (ORDER BY epoch_s, sensor_id) AS seq_no, event_time, temperature, sensor_id
FROM dated_results
WHERE is_anomaly AND epoch_s BETWEEN 1706054400 AND 9223372036
