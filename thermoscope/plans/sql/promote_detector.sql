WITH paired AS (
    SELECT is_spike,
           bool_or(flagged) FILTER (detector = 'current') AS by_current,
           bool_or(flagged) FILTER (detector = 'candidate') AS by_candidate,
           if(by_candidate = by_current, 0, if(by_candidate = is_spike, 1, -1))
               * if(is_spike, 10, 1) AS saving
    FROM scored_labels
    GROUP BY review_id, is_spike
),
totals AS (
    SELECT count(*) AS n_labeled,
           count(*) FILTER (by_candidate = is_spike AND by_current <> is_spike) AS n_fixed,
           count(*) FILTER (by_current = is_spike AND by_candidate <> is_spike) AS n_broken,
           sum(saving) / sqrt(nullif(sum(saving * saving), 0)) AS evidence,
           nullif(count(*) FILTER (is_spike), 0) AS n_spikes,
           count(*) FILTER (by_current AND is_spike) / n_spikes AS current_recall,
           count(*) FILTER (by_candidate AND is_spike) / n_spikes AS candidate_recall
    FROM paired
)
SELECT 'current' AS current_detector, 'candidate' AS candidate_detector, * EXCLUDE (n_spikes),
       coalesce(evidence >= 2.33 AND current_recall - candidate_recall <= 0.02, false) AS promoted
FROM totals
