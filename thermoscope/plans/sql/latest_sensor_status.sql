WITH latest AS (
    SELECT *, max(epoch_s) FILTER (is_anomaly) OVER (PARTITION BY sensor_id) AS last_anomaly_epoch_s
    FROM timed_results
    WHERE epoch_s <= 1706659200
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY epoch_s DESC) = 1
)
SELECT sensor_id, epoch_s AS last_epoch_s, temperature, is_anomaly, last_anomaly_epoch_s,
       NOT coalesce(epoch_s >= 1706659200 - 3600, false) AS is_silent
FROM (SELECT DISTINCT sensor_id FROM stored_results) LEFT JOIN latest USING (sensor_id)
