SELECT w.sensor_id, w.epoch_s, w.temperature, w.is_anomaly,
       CASE WHEN s.sensor_id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM winning_writes w
LEFT JOIN stored_results s ON s.sensor_id = w.sensor_id AND s.epoch_s = w.epoch_s
UNION ALL
SELECT *, 'kept' FROM stored_results ANTI JOIN winning_writes USING (sensor_id, epoch_s)
