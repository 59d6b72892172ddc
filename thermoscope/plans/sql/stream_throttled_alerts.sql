WITH RECURSIVE anomalies AS (
    SELECT sensor_id, epoch_s, temperature,
           row_number() OVER (PARTITION BY sensor_id ORDER BY epoch_s) AS position,
           count(*) OVER (PARTITION BY sensor_id) AS total
    FROM timed_results
    WHERE is_anomaly
),
linked AS MATERIALIZED (
    SELECT a.*, coalesce(n.position, a.total + 1) AS next_position
    FROM anomalies a
    ASOF LEFT JOIN anomalies n ON n.sensor_id = a.sensor_id AND n.epoch_s >= a.epoch_s + 600
),
alerts AS (
    FROM linked WHERE position = 1
    UNION ALL
    SELECT l.*
    FROM alerts a JOIN linked l ON l.sensor_id = a.sensor_id AND l.position = a.next_position
)
SELECT sensor_id, epoch_s, temperature, next_position - position - 1 AS n_suppressed FROM alerts
