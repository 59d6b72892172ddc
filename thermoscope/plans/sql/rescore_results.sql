SELECT sensor_id, epoch_s, temperature, is_anomaly AS was_anomaly, flagged AS is_anomaly
FROM scored_results r
WHERE detector = 'candidate' AND r.is_anomaly <> flagged
