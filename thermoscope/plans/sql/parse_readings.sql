SELECT partition_id, log_offset, sensor_id, temperature, epoch_s FROM parsed_messages
