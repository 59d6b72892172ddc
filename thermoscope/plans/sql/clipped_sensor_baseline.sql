WITH RECURSIVE passes AS (
    SELECT sensor_id, count(*) AS n_readings, 0 AS n_rounds, list(temperature) AS kept
    FROM stored_results
    WHERE isfinite(temperature)
    GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, n_readings, n_rounds + 1,
           [x FOR x IN kept IF abs(x - mean) <= 3 * spread] AS inside
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM passes)
    WHERE n_rounds < 10 AND list_min(kept) < list_max(kept) AND len(inside) < len(kept)
)
SELECT sensor_id, n_readings, len(kept) AS n_kept, n_rounds, list_min(kept) AS min_temperature,
       list_avg(kept) AS mean_temperature, list_max(kept) AS max_temperature
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY sensor_id)
