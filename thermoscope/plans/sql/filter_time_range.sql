SELECT * FROM stored_results WHERE epoch_s >= 1706659200 - 86400 AND NOT isnan(epoch_s)
