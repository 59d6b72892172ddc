SELECT sensor_id, lag(epoch_s) OVER (PARTITION BY sensor_id ORDER BY epoch_s) AS start_epoch_s,
       epoch_s AS end_epoch_s
FROM timed_results
QUALIFY end_epoch_s - start_epoch_s > 300
