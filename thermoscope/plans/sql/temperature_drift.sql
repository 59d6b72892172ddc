WITH readings AS (SELECT event_date, temperature FROM timed_results WHERE measured IS NOT NULL),
together AS (
    SELECT event_date, temperature, 1 AS own FROM readings
    UNION ALL
    SELECT event_date, temperature, 0
    FROM (SELECT DISTINCT event_date FROM readings), pooled_samples
),
shares AS (
    SELECT event_date, own,
           sum(own) OVER (day ORDER BY temperature) / sum(own) OVER day AS of_date,
           sum(1 - own) OVER (day ORDER BY temperature) / nullif(sum(1 - own) OVER day, 0)
               AS of_pool
    FROM together
    WINDOW day AS (PARTITION BY event_date)
)
SELECT event_date, sum(own)::BIGINT AS n_readings, max(abs(of_date - of_pool)) AS distance
FROM shares
GROUP BY event_date
