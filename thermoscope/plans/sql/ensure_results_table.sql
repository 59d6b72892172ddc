SELECT sensor_id, epoch_s, temperature, is_anomaly FROM stored_results
