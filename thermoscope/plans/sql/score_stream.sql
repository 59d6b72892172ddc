SELECT sensor_id, epoch_s, temperature, is_anomaly FROM judged_messages WHERE detector = 'current'
