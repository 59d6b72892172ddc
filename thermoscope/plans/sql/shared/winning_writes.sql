SELECT *, count(*) OVER (PARTITION BY sensor_id, epoch_s) AS n_writes
FROM valid_writes
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, epoch_s ORDER BY written_at DESC, write_id DESC
) = 1
