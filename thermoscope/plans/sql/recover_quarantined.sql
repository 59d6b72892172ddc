WITH rejects AS (
    SELECT partition_id, log_offset, p.ingest_ts,
           TRY_CAST(TRY(decode(payload)) AS JSON) AS document,
           CASE WHEN NOT is_object THEN 'malformed'
                WHEN coalesce(sensor_id, '') = '' THEN 'missing_sensor'
                ELSE 'bad_timestamp' END AS reject_reason
    FROM parsed_messages p
    JOIN sensor_messages USING (partition_id, log_offset)
    WHERE topic = 'temperature-data'
      AND (sensor_id <> '' AND abs(epoch_s) <= 9223372036) IS NOT TRUE
),
items AS (
    SELECT *, unnest(if(json_type(document) = 'ARRAY', document -> '$[*]', [document])) AS item
    FROM rejects
),
spellings AS (
    SELECT *, [
        if(name IN json_keys(item), [item ->> name],
           [item ->> k FOR k IN json_keys(item) IF lower(k) = name])
        FOR name IN ['sensor_id', 'timestamp', 'temperature']
    ] AS offered,
    [if(len([v FOR v IN o IF v IS DISTINCT FROM o[1]]) = 0, o[1], NULL) FOR o IN offered] AS agreed,
    '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?' AS json_number
    FROM items
),
texts AS (
    SELECT *, epoch_us(ingest_ts) / 1e6 AS arrival_s, agreed[1] AS sensor_id,
           if(regexp_full_match(agreed[2], json_number), agreed[2], NULL) AS clock,
           if(regexp_full_match(agreed[3], json_number), agreed[3], NULL) AS degrees
    FROM spellings
),
salvaged AS (
    SELECT partition_id, log_offset, ingest_ts, sensor_id, reject_reason,
           TRY_CAST(clock AS DOUBLE) / rate AS epoch_s,
           if(isfinite(TRY_CAST(degrees AS DOUBLE)), TRY_CAST(degrees AS DOUBLE), NULL) AS temperature
    FROM texts, (VALUES (1e0), (1e3), (1e6), (1e9)) rates(rate)
    WHERE sensor_id <> '' AND epoch_s BETWEEN arrival_s - 90 * 86400 AND arrival_s + 600
),
winners AS (
    SELECT *, 'current' AS detector
    FROM (FROM salvaged UNION ALL BY NAME FROM valid_messages)
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, epoch_s ORDER BY ingest_ts DESC, partition_id DESC, log_offset DESC
    ) = 1
)
SELECT sensor_id, epoch_s, temperature, coalesce(s.flagged, false) AS is_anomaly, reject_reason
FROM winners w
ASOF LEFT JOIN score_steps s ON s.detector = w.detector AND w.temperature > s.above
WHERE reject_reason IS NOT NULL
