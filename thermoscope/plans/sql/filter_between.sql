SELECT * FROM stored_results WHERE temperature BETWEEN 20 AND 40
