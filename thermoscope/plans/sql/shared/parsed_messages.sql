SELECT partition_id, log_offset, ingest_ts,
       object IS NOT NULL AS is_object,
       json_extract_string(object, '$.sensor_id') AS sensor_id,
       CASE WHEN json_type(object, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(object, '$.temperature')::DOUBLE END AS temperature,
       CASE WHEN json_type(object, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(object, '$.timestamp')::DOUBLE END AS epoch_s
FROM message_objects
