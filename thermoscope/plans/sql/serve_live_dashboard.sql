WITH refreshes(refresh_no, now_s) AS (VALUES (1, 1706400000), (2, 1706659200)),
winners AS (
    SELECT *, 'current' AS detector
    FROM refreshes
    JOIN valid_messages ON refresh_no = 2 OR epoch(ingest_ts) < now_s
    QUALIFY row_number() OVER (
        PARTITION BY refresh_no, sensor_id, epoch_s
        ORDER BY ingest_ts DESC, partition_id DESC, log_offset DESC
    ) = 1
),
results AS (
    SELECT refresh_no, sensor_id, epoch_s, temperature, coalesce(flagged, false) AS is_anomaly
    FROM winners w
    ASOF LEFT JOIN score_steps s ON s.detector = w.detector AND w.temperature > s.above
    UNION ALL
    SELECT refresh_no, sensor_id, epoch_s, temperature, is_anomaly
    FROM (FROM refreshes, stored_results)
    ANTI JOIN winners USING (refresh_no, sensor_id, epoch_s)
),
tested AS (
    SELECT *,
           CASE selection
               WHEN 'default' THEN epoch_s >= now_s - 604800 AND NOT isnan(epoch_s)
               WHEN 'anomalies' THEN is_anomaly
               ELSE epoch_s >= now_s - 86400 AND NOT isnan(epoch_s)
                   AND temperature > 30 AND NOT isnan(temperature)
                   AND sensor_id IN ('sensor_1', 'sensor_2')
           END AS matches,
           CASE WHEN abs(epoch_s) <= 9223372036 THEN make_timestamp(
               floor(epoch_s)::BIGINT * 1000000 + round((epoch_s - floor(epoch_s)) * 1e6)::BIGINT
           ) END AS event_time
    FROM (FROM refreshes, (VALUES ('default'), ('anomalies'), ('hot')) selections(selection))
    LEFT JOIN results USING (refresh_no)
)
SELECT refresh_no, selection, count(*) FILTER (matches) AS n_readings,
       count(*) FILTER (matches AND is_anomaly) AS n_anomalies,
       min(event_time) FILTER (matches) AS first_time,
       max(event_time) FILTER (matches) AS last_time,
       count(DISTINCT sensor_id) AS n_sensor_options
FROM tested
GROUP BY refresh_no, selection
