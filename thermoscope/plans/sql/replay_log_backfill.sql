SELECT sensor_id, epoch_s, temperature, is_anomaly, true AS replayed
FROM judged_messages
WHERE detector = 'candidate'
UNION ALL
SELECT *, false FROM stored_results ANTI JOIN winning_messages USING (sensor_id, epoch_s)
