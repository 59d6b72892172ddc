WITH used AS (
    SELECT detector, score, is_spike, epoch_s < 1706054400 AS trains
    FROM scored_labels
    WHERE score IS NOT NULL AND abs(epoch_s) <= 9223372036
),
trials AS (
    SELECT detector, score,
           coalesce(2 * count(*) FILTER (is_spike) OVER higher / nullif(
               count(*) OVER higher + count(*) FILTER (is_spike) OVER (PARTITION BY detector), 0
           ), 0) AS f1
    FROM used
    WHERE trains
    WINDOW higher AS (
        PARTITION BY detector ORDER BY score DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    )
),
best AS (
    SELECT detector, score AS learned_cut, f1 AS train_f1
    FROM trials
    QUALIFY row_number() OVER (PARTITION BY detector ORDER BY f1 DESC, score DESC) = 1
)
SELECT detector, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       learned_cut, train_f1,
       CASE WHEN learned_cut IS NOT NULL THEN coalesce(
           2 * count(*) FILTER (NOT trains AND is_spike AND score > learned_cut) / nullif(
               count(*) FILTER (NOT trains AND score > learned_cut)
               + count(*) FILTER (NOT trains AND is_spike), 0
           ), 0) END AS test_f1
FROM detectors LEFT JOIN best USING (detector) LEFT JOIN used USING (detector)
GROUP BY detector, learned_cut, train_f1
