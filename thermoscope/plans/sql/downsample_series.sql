SELECT sensor_id, epoch_s, temperature, is_anomaly
FROM timed_results
WHERE measured IS NOT NULL
WINDOW bucket AS (PARTITION BY sensor_id, floor(epoch_s / 600))
QUALIFY 1 IN (
    row_number() OVER (bucket ORDER BY epoch_s),
    row_number() OVER (bucket ORDER BY epoch_s DESC),
    row_number() OVER (bucket ORDER BY temperature, epoch_s),
    row_number() OVER (bucket ORDER BY temperature DESC, epoch_s)
)
