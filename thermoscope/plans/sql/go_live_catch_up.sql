SELECT sensor_id, epoch_s, temperature, is_anomaly,
       if(log_offset <= last_offset, 'backlog', 'live') AS origin
FROM judged_messages
LEFT JOIN (
    SELECT partition_id, max(log_offset) AS last_offset
    FROM sensor_messages
    WHERE topic = 'temperature-data' AND epoch(ingest_ts) < 1706572800
    GROUP BY partition_id
) USING (partition_id)
WHERE detector = 'current'
