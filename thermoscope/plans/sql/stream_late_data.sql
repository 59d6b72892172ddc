WITH readings AS (
    SELECT floor(epoch_s / 86400)::INTEGER AS day_no,
           greatest(floor(min(epoch(ingest_ts)) / 86400)::INTEGER - day_no, 0) AS delay
    FROM valid_messages
    GROUP BY sensor_id, epoch_s
)
SELECT DATE '1970-01-01' + day_no AS event_date, count(*) AS n_readings,
       count(*) FILTER (delay > 0) AS n_late, max(delay) AS max_delay_days
FROM readings
GROUP BY ALL
