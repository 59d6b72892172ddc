-- Each raw reading with the verdicts of the deployed and the candidate detector.
SELECT r.*, coalesce(a.flagged, false) AS by_current, coalesce(b.flagged, false) AS by_candidate
FROM (
    SELECT *, CASE WHEN isfinite(temperature) THEN temperature END AS measured FROM sensor_readings
) r
ASOF LEFT JOIN (FROM score_steps WHERE detector = 'current') a ON r.measured > a.above
ASOF LEFT JOIN (FROM score_steps WHERE detector = 'candidate') b ON r.measured > b.above
