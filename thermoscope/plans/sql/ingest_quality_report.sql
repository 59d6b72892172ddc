WITH valid AS (
    SELECT *, row_number() OVER (
        PARTITION BY sensor_id, epoch_s ORDER BY ingest_ts, partition_id, log_offset
    ) AS delivery_no
    FROM valid_messages
)
SELECT date_trunc('hour', make_timestamp(epoch_us(m.ingest_ts))) AS hour_start,
       count(*) AS n_messages,
       count(*) FILTER (delivery_no IS NULL) AS n_invalid,
       count(delivery_no) FILTER (v.temperature IS NULL) AS n_no_temperature,
       count(*) FILTER (delivery_no > 1) AS n_repeats,
       count(*) FILTER (epoch_us(v.ingest_ts) / 1e6 - v.epoch_s > 600) AS n_late
FROM parsed_messages m LEFT JOIN valid v USING (partition_id, log_offset)
GROUP BY ALL
