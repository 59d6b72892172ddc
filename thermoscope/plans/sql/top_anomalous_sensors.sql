WITH days AS (
    SELECT event_date, sensor_id, count(*) FILTER (is_anomaly) AS n_anomalies,
           count(*) AS n_readings
    FROM timed_results
    GROUP BY ALL
)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY n_anomalies DESC, sensor_id))::INTEGER
           AS rank_no,
       sensor_id, n_anomalies, n_readings
FROM days
WHERE n_anomalies > 0
QUALIFY rank_no <= 10
