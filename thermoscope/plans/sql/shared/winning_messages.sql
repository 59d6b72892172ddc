SELECT *
FROM valid_messages
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, epoch_s ORDER BY ingest_ts DESC, partition_id DESC, log_offset DESC
) = 1
