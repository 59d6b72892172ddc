WITH normal AS (FROM timed_results WHERE NOT is_anomaly AND measured IS NOT NULL)
SELECT r.sensor_id, r.epoch_s, r.temperature,
       b.epoch_s AS before_epoch_s, b.temperature AS before_temperature,
       a.epoch_s AS after_epoch_s, a.temperature AS after_temperature
FROM timed_results r
ASOF LEFT JOIN normal b ON b.sensor_id = r.sensor_id AND b.epoch_s < r.epoch_s
ASOF LEFT JOIN normal a ON a.sensor_id = r.sensor_id AND a.epoch_s > r.epoch_s
WHERE r.is_anomaly
