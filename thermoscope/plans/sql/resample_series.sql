WITH used AS (FROM timed_results WHERE measured IS NOT NULL),
grid AS (
    SELECT DISTINCT sensor_id, (floor(epoch_s / 60) + unnest(range(6))) * 60 AS minute_s FROM used
)
SELECT g.sensor_id, make_timestamp(minute_s::BIGINT * 1000000) AS grid_time,
       CASE WHEN b.epoch_s = minute_s THEN b.temperature
            ELSE b.temperature + (a.temperature - b.temperature)
                 * (minute_s - b.epoch_s) / (a.epoch_s - b.epoch_s) END AS temperature,
       b.epoch_s <> minute_s AS interpolated
FROM grid g
ASOF JOIN used b ON b.sensor_id = g.sensor_id AND b.epoch_s <= minute_s
ASOF JOIN used a ON a.sensor_id = g.sensor_id AND a.epoch_s >= minute_s
WHERE a.epoch_s - b.epoch_s <= 300
