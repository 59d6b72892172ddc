SELECT * FROM stored_results WHERE sensor_id IN ('sensor_1', 'sensor_2', 'sensor_10')
