SELECT time_range, (1706659200 - length_s)::DOUBLE AS cutoff_s
FROM (VALUES ('Last Hour', 3600), ('Last 24 Hours', 86400), ('Last 7 Days', 604800),
             ('Last 30 Days', 2592000), ('All Time', NULL)) AS lengths(time_range, length_s)
