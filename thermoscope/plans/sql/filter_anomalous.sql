SELECT * FROM stored_results WHERE is_anomaly
