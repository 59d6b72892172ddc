SELECT topic, partition_id,
       lag(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) + 1
           AS first_missing,
       log_offset - 1 AS last_missing,
       log_offset - first_missing AS n_missing
FROM sensor_messages
QUALIFY n_missing > 0
