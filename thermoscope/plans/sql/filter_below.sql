SELECT * FROM stored_results WHERE temperature < 20
