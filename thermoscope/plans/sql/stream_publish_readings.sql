SELECT sensor_id, temperature, epoch_s FROM sensor_readings
