SELECT sensor_id, epoch_s, temperature, by_current AS is_anomaly FROM scored_readings
