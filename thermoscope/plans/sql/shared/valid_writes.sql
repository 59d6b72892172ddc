SELECT DISTINCT * FROM result_writes WHERE sensor_id <> '' AND abs(epoch_s) <= 9223372036
