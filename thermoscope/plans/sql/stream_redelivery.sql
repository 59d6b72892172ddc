SELECT sensor_id, n_deliveries, count(*) AS n_rows, count(*) FILTER (is_anomaly) AS n_anomalies
FROM judged_messages
JOIN (SELECT sensor_id, 2 * count(*) AS n_deliveries FROM valid_messages GROUP BY sensor_id)
USING (sensor_id)
WHERE detector = 'current'
GROUP BY ALL
