WITH pool AS (
    SELECT count(*) AS n, list(score ORDER BY score) AS scores,
           unnest([1, 2, 5, 10, 20]) AS contamination_pct
    FROM scored_samples
    WHERE detector = 'current'
),
cuts AS (
    SELECT contamination_pct, (n - 1) * (1 - contamination_pct / 100) AS position,
           scores[floor(position)::BIGINT + 1] AS below,
           below + (position - floor(position)) * (scores[ceil(position)::BIGINT + 1] - below)
               AS new_cut
    FROM pool
)
SELECT contamination_pct, new_cut, count(sensor_id) AS n_flagged,
       count(DISTINCT sensor_id) AS n_sensors
FROM cuts LEFT JOIN (FROM scored_results WHERE detector = 'current') ON score > new_cut
GROUP BY ALL
