SELECT sensor_id, epoch_s, temperature, is_anomaly, detector
FROM judged_messages
WHERE detector = CASE WHEN epoch(ingest_ts) < 1706400000 THEN 'current' ELSE 'candidate' END
