-- The stored results whose clock can be a real time. "measured" is the temperature if finite.
SELECT *,
       DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS event_date,
       CASE WHEN isfinite(temperature) THEN temperature END AS measured
FROM stored_results
WHERE abs(epoch_s) <= 9223372036
