SELECT * FROM stored_results WHERE NOT is_anomaly
