WITH fields AS (
    SELECT make_timestamp(epoch_us(ingest_ts)) AS seen, unnest(json_keys(object)) AS field_name,
           unnest(json_type(object, '$.*')) AS parsed_type
    FROM message_objects
),
typed AS (
    SELECT *, CASE WHEN parsed_type = 'VARCHAR' THEN 'string'
                   WHEN parsed_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                   ELSE lower(parsed_type) END AS json_type
    FROM fields
)
SELECT field_name, json_type, count(*) AS n_messages, min(seen) AS first_seen,
       max(seen) AS last_seen,
       (field_name, json_type) IN (
           ('sensor_id', 'string'), ('temperature', 'number'), ('timestamp', 'number')
       ) AS is_expected
FROM typed
GROUP BY field_name, json_type
