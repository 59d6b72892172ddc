WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY epoch_s)
              - row_number() OVER (PARTITION BY sensor_id, measured ORDER BY epoch_s) AS run
    FROM timed_results
)
SELECT sensor_id, min(epoch_s) AS start_epoch_s, max(epoch_s) AS end_epoch_s,
       measured AS temperature, count(*) AS n_readings, count(*) FILTER (is_anomaly) AS n_anomalies
FROM numbered
WHERE measured IS NOT NULL
GROUP BY sensor_id, measured, run
HAVING count(*) >= 10
