SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY epoch_s) AS seq_no FROM stored_results
