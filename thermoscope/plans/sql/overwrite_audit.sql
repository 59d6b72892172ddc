SELECT write_id, sensor_id, epoch_s, temperature, is_anomaly,
       lag(write_id) OVER writes AS old_write_id,
       lag(temperature) OVER writes AS old_temperature,
       lag(is_anomaly) OVER writes AS was_anomaly
FROM valid_writes
WINDOW writes AS (PARTITION BY sensor_id, epoch_s ORDER BY written_at, write_id)
QUALIFY old_write_id IS NOT NULL
    AND (temperature IS DISTINCT FROM old_temperature OR is_anomaly <> was_anomaly)
