SELECT l.*, s.score, coalesce(s.flagged, false) AS flagged
FROM (
    SELECT detector, review_id, epoch_s, is_spike,
           CASE WHEN isfinite(temperature) THEN temperature END AS measured
    FROM labeled_readings, detectors
    WHERE is_spike IS NOT NULL
) l
ASOF LEFT JOIN score_steps s ON s.detector = l.detector AND l.measured > s.above
