-- All stored results with their UTC time to the nearest microsecond, where they have one.
SELECT *,
       CASE WHEN abs(epoch_s) <= 9223372036 THEN make_timestamp(
           floor(epoch_s)::BIGINT * 1000000 + round((epoch_s - floor(epoch_s)) * 1000000)::BIGINT
       ) END AS event_time
FROM stored_results
