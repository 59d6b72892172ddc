WITH clocks AS (
    SELECT sensor_id, ingest_ts, epoch_us(ingest_ts) / 1e6 - epoch_s AS delay_s,
           CASE WHEN epoch_s IS NULL THEN 'missing'
                WHEN abs(epoch_s) > 9223372036 THEN 'impossible'
                WHEN delay_s < -600 THEN 'ahead'
                WHEN delay_s > 365 * 86400 THEN 'reset' END AS fault
    FROM parsed_messages
    WHERE sensor_id <> ''
)
SELECT sensor_id,
       count(*) AS n_messages,
       count(*) FILTER (fault = 'missing') AS n_missing,
       count(*) FILTER (fault = 'impossible') AS n_impossible,
       count(*) FILTER (fault = 'ahead') AS n_ahead,
       count(*) FILTER (fault = 'reset') AS n_reset,
       make_timestamp(max(epoch_us(ingest_ts)) FILTER (fault IS NOT NULL)) AS last_fault_at,
       min(delay_s) FILTER (fault IS NULL) AS min_delay_s
FROM clocks
GROUP BY sensor_id
HAVING count(fault) > 0
