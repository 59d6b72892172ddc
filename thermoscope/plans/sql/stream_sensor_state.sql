SELECT sensor_id, epoch_s, temperature, is_anomaly, write_id
FROM valid_writes
WHERE epoch_s <= epoch_us(written_at) / 1e6 + 600
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY epoch_s DESC, written_at DESC, write_id DESC
) = 1
