SELECT * FROM stored_results WHERE temperature > 30 AND NOT isnan(temperature)
