SELECT partition_id, log_offset,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN coalesce(sensor_id, '') = '' THEN 'missing_sensor'
            WHEN abs(epoch_s) <= 9223372036 THEN 'accepted'
            ELSE 'bad_timestamp' END AS outcome
FROM parsed_messages
