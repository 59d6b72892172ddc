SELECT sensor_id, row_number() OVER (ORDER BY sensor_id) AS seq_no
FROM (SELECT DISTINCT sensor_id FROM stored_results)
