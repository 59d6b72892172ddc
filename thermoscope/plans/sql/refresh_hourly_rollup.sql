WITH merged AS (
    SELECT sensor_id, epoch_s, temperature, is_anomaly, true AS written FROM winning_writes
    UNION ALL
    SELECT sensor_id, epoch_s, temperature, is_anomaly, false
    FROM timed_results ANTI JOIN winning_writes USING (sensor_id, epoch_s)
)
SELECT sensor_id, make_timestamp(floor(epoch_s / 3600)::BIGINT * 3600000000) AS hour_start,
       count(*) AS n_readings, count(*) FILTER (is_anomaly) AS n_anomalies,
       avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
       bool_or(written) AS touched
FROM merged
GROUP BY ALL
