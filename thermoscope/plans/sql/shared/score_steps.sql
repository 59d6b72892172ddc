-- Each detector's score between neighbouring split values, from the one leaf of every tree that
-- holds the interval. Paths are added as decimals so that equal scores tie exactly.
WITH RECURSIVE nodes AS (
    SELECT detector, tree_id, generate_subscripts(nodes, 1) - 1 AS pos,
           unnest(nodes, recursive := true)
    FROM detector_trees
),
walk AS (
    SELECT *, 0 AS depth, '-inf'::DOUBLE AS above, 'inf'::DOUBLE AS up_to FROM nodes WHERE pos = 0
    UNION ALL
    SELECT n.*, w.depth + 1,
           CASE WHEN n.pos = w.left_pos THEN w.above ELSE greatest(w.above, w.split_value) END,
           CASE WHEN n.pos = w.left_pos THEN least(w.up_to, w.split_value) ELSE w.up_to END
    FROM (SELECT *, unnest([left_pos, right_pos]) AS child FROM walk) w
    JOIN nodes n ON n.tree_id = w.tree_id AND n.pos = w.child
),
average_paths AS (
    SELECT n, CASE WHEN n <= 2 THEN n - 1
                   ELSE 2 * (ln(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n END AS c
    FROM (SELECT n_samples AS n FROM nodes UNION SELECT sample_size FROM detectors)
),
leaves AS (
    SELECT detector, above, up_to, depth + c::DECIMAL(18, 14) AS path
    FROM walk JOIN average_paths ON n = n_samples
    WHERE split_value IS NULL
),
steps AS (
    SELECT e.detector, max(l.above) AS above, e.up_to, sum(l.path)::DOUBLE / count(*) AS mean_path
    FROM (SELECT DISTINCT detector, up_to FROM leaves) e
    JOIN leaves l ON l.above < e.up_to AND e.up_to <= l.up_to
    GROUP BY e.detector, l.detector, e.up_to
    HAVING min(l.detector) = e.detector
)
SELECT detector, above, up_to, pow(2, -mean_path / c) AS score, score > score_cut AS flagged
FROM steps JOIN detectors USING (detector) JOIN average_paths ON n = sample_size
