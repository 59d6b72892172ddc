SELECT DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS event_date,
       count(*) FILTER (by_current AND by_candidate) AS n_both,
       count(*) FILTER (by_current AND NOT by_candidate) AS n_current_only,
       count(*) FILTER (NOT by_current AND by_candidate) AS n_candidate_only,
       count(*) FILTER (NOT by_current AND NOT by_candidate) AS n_neither
FROM scored_readings
WHERE abs(epoch_s) <= 9223372036
GROUP BY ALL
