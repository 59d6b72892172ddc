-- Each winning message once per detector, with that detector's verdict.
SELECT m.*, coalesce(s.flagged, false) AS is_anomaly
FROM (SELECT winning_messages.*, detector FROM winning_messages, detectors) m
ASOF LEFT JOIN score_steps s ON s.detector = m.detector AND m.temperature > s.above
