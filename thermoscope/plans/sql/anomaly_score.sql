SELECT sensor_id, epoch_s, temperature, score FROM scored_results WHERE detector = 'current'
