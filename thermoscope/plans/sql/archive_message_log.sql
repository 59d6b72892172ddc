-- DuckDB has no CRC-32, so it is worked out from the polynomial 0xEDB88320, a byte at a time.
WITH lookup AS (
    SELECT [
        list_reduce(range(8), lambda crc, step: xor(crc >> 1, (crc & 1) * 3988292384), byte)
        FOR byte IN range(256)
    ] AS remainders
),
checked AS (
    SELECT *, xor(4294967295, list_reduce(
        [('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex(payload), '..')],
        lambda crc, byte: xor(crc >> 8, remainders[xor(crc & 255, byte) + 1]),
        4294967295
    )) AS checksum
    FROM sensor_messages, lookup
)
SELECT topic, partition_id, make_timestamp(epoch_us(ingest_ts))::DATE AS arrival_date,
       count(*) AS n_messages, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) FILTER (payload IS NULL) AS n_null_payloads,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       coalesce(sum(checksum), 0)::BIGINT AS payload_checksum
FROM checked
GROUP BY ALL
