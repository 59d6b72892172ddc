WITH matches AS (
    SELECT filter_id, count(*) AS n_readings, count(*) FILTER (is_anomaly) AS n_anomalies,
           min(epoch_s) FILTER (abs(epoch_s) <= 9223372036) AS first_epoch_s,
           max(epoch_s) FILTER (abs(epoch_s) <= 9223372036) AS last_epoch_s
    FROM saved_filters JOIN range_cutoffs USING (time_range)
    JOIN stored_results
      ON (cutoff_s IS NULL OR (epoch_s >= cutoff_s AND NOT isnan(epoch_s)))
     AND (coalesce(len(sensor_ids), 0) = 0 OR list_contains(sensor_ids, 'All')
          OR list_contains(sensor_ids, sensor_id))
     AND CASE WHEN temp_filter = 'Above 30°C' THEN temperature > 30 AND NOT isnan(temperature)
              WHEN temp_filter = 'Below 20°C' THEN temperature < 20
              WHEN temp_filter = 'Custom Range' AND temp_min IS NOT NULL AND temp_max IS NOT NULL
              THEN temperature BETWEEN temp_min AND temp_max AND NOT isnan(temp_max)
              ELSE true END
     AND CASE anomaly_filter WHEN 'Anomalies Only' THEN is_anomaly
                             WHEN 'Normal Only' THEN NOT is_anomaly ELSE true END
    GROUP BY filter_id
)
SELECT filter_id, c.time_range IS NOT NULL AS is_valid,
       CASE WHEN is_valid THEN coalesce(n_readings, 0) END AS n_readings,
       CASE WHEN is_valid THEN coalesce(n_anomalies, 0) END AS n_anomalies,
       first_epoch_s, last_epoch_s
FROM saved_filters f
LEFT JOIN range_cutoffs c ON c.time_range = f.time_range
LEFT JOIN matches USING (filter_id)
