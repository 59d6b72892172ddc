SELECT sensor_id, count(*) AS n_readings, count(*) FILTER (flagged) AS n_detected,
       max(measured) FILTER (NOT flagged) AS hottest_normal
FROM scored_results
WHERE detector = 'current'
GROUP BY sensor_id
