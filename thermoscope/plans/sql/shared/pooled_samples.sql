SELECT temperature FROM normal_samples WHERE isfinite(temperature)
UNION ALL
SELECT temperature FROM hot_samples WHERE isfinite(temperature)
