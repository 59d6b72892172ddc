SELECT p.detector, s.score
FROM (SELECT detector, temperature FROM pooled_samples, detectors) p
ASOF JOIN score_steps s ON s.detector = p.detector AND p.temperature > s.above
