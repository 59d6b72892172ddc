SELECT sensor_id, epoch_s, temperature,
       'Anomaly: sensor_id=' || sensor_id || ', temp=' || spelled[1] || ', time=' || spelled[2]
           AS report_line
FROM (
    SELECT *, [
        CASE WHEN x IS NULL THEN 'null' WHEN isnan(x) THEN 'NaN'
             ELSE replace(printf('%.6f', x), 'inf', 'Infinity') END
        FOR x IN [temperature, epoch_s]
    ] AS spelled
    FROM stored_results
    WHERE is_anomaly
)
