WITH pools AS (
    SELECT detector, count(score) AS n_samples, list(score ORDER BY score) AS scores,
           (n_samples - 1) * (1 - contamination) AS position
    FROM detectors LEFT JOIN scored_samples USING (detector)
    GROUP BY detector, contamination
),
cuts AS (
    SELECT detector, n_samples, scores[floor(position)::BIGINT + 1] AS below,
           below + (position - floor(position)) * (scores[ceil(position)::BIGINT + 1] - below)
               AS new_cut
    FROM pools
)
SELECT detector, n_samples, new_cut, count(*) FILTER (score > new_cut) AS n_flagged
FROM cuts LEFT JOIN scored_samples USING (detector)
GROUP BY ALL
