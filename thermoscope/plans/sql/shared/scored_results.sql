-- Each stored result once per detector, with that detector's score and verdict.
SELECT r.*, s.score, coalesce(s.flagged, false) AS flagged
FROM (
    SELECT stored_results.*, detector,
           CASE WHEN isfinite(temperature) THEN temperature END AS measured
    FROM stored_results, detectors
) r
ASOF LEFT JOIN score_steps s ON s.detector = r.detector AND r.measured > s.above
