-- The topic's messages. "object" is the payload if that is a JSON object.
SELECT partition_id, log_offset, ingest_ts,
       CASE WHEN json_type(document) = 'OBJECT' THEN document END AS object
FROM (
    SELECT *, TRY_CAST(TRY(decode(payload)) AS JSON) AS document
    FROM sensor_messages
    WHERE topic = 'temperature-data'
)
