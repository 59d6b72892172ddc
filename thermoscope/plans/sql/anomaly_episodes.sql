WITH marked AS (
    SELECT *, coalesce(lag(is_anomaly) OVER series AND epoch_s - lag(epoch_s) OVER series <= 300,
                       false) AS continues
    FROM timed_results
    WINDOW series AS (PARTITION BY sensor_id ORDER BY epoch_s)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY sensor_id ORDER BY epoch_s)
              AS episode
    FROM marked
    WHERE is_anomaly
)
SELECT sensor_id, min(epoch_s) AS start_epoch_s, max(epoch_s) AS end_epoch_s,
       count(*) AS n_readings, max(measured) AS peak_temperature
FROM numbered
GROUP BY sensor_id, episode
