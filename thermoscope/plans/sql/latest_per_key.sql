SELECT sensor_id, epoch_s, temperature, is_anomaly, write_id, n_writes FROM winning_writes
