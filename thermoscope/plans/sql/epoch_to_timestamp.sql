SELECT sensor_id, epoch_s, event_time, event_time::DATE AS event_date FROM dated_results
