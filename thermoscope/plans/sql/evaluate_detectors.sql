WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY detector ORDER BY score NULLS LAST)
              + (count(*) OVER (PARTITION BY detector, score) - 1) / 2 AS mid_rank
    FROM scored_labels
),
totals AS (
    SELECT detector,
           count(*) FILTER (flagged AND is_spike) AS n_caught,
           count(*) FILTER (NOT flagged AND is_spike) AS n_missed,
           count(*) FILTER (flagged AND NOT is_spike) AS n_false_alarms,
           count(*) FILTER (NOT flagged AND NOT is_spike) AS n_quiet,
           count(score) FILTER (is_spike) AS spikes,
           count(score) FILTER (NOT is_spike) AS others,
           sum(mid_rank) FILTER (is_spike AND score IS NOT NULL) AS rank_sum
    FROM detectors LEFT JOIN ranked USING (detector)
    GROUP BY detector
)
SELECT detector, n_caught, n_missed, n_false_alarms, n_quiet,
       n_caught / nullif(n_caught + n_false_alarms, 0) AS precision_rate,
       n_caught / nullif(n_caught + n_missed, 0) AS recall_rate,
       (rank_sum - spikes * (spikes + 1) / 2) / nullif(spikes * others, 0) AS roc_auc
FROM totals
