WITH baselines AS (
    SELECT sensor_id, avg(temperature) AS mean, stddev_samp(temperature) AS spread
    FROM stored_results
    WHERE NOT is_anomaly AND isfinite(temperature)
    GROUP BY sensor_id
    HAVING count(*) >= 30 AND min(temperature) < max(temperature)
)
SELECT DISTINCT sensor_id, epoch_s, temperature, (temperature - mean) / spread AS deviation
FROM sensor_readings JOIN baselines USING (sensor_id)
WHERE isfinite(temperature) AND abs(epoch_s) <= 9223372036 AND abs(deviation) > 3
