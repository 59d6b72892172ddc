WITH marked AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY sensor_id ORDER BY epoch_s) > 300 AS opens
    FROM sensor_readings
    WHERE sensor_id <> '' AND abs(epoch_s) <= 9223372036
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY epoch_s) AS session_no
    FROM marked
)
SELECT sensor_id, min(epoch_s) AS start_epoch_s, max(epoch_s) AS end_epoch_s, count(*) AS n_rows,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature
FROM numbered
GROUP BY sensor_id, session_no
