WITH arrivals AS (
    SELECT CASE WHEN epoch(m.ingest_ts) < 1706400000 THEN 1 ELSE 2 END AS arrives_for, v.*
    FROM parsed_messages m
    LEFT JOIN valid_messages v ON v.partition_id = m.partition_id AND v.log_offset = m.log_offset
),
runs AS (SELECT unnest([1, 2, 3]) AS run_no),
stored AS (
    SELECT run_no, temperature
    FROM runs JOIN arrivals ON arrives_for <= run_no AND sensor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_no, sensor_id, epoch_s
        ORDER BY ingest_ts DESC, partition_id DESC, log_offset DESC
    ) = 1
),
judged AS (
    SELECT run_no, flagged
    FROM stored ASOF LEFT JOIN (FROM score_steps WHERE detector = 'current') ON temperature > above
)
SELECT run_no,
       (SELECT count(*) FROM arrivals WHERE arrives_for = run_no) AS n_consumed,
       (SELECT count(*) FROM arrivals WHERE arrives_for = run_no AND sensor_id IS NULL)
           AS n_rejected,
       (SELECT count(*) FROM judged j WHERE j.run_no = runs.run_no) AS n_rows,
       (SELECT count(*) FROM judged j WHERE j.run_no = runs.run_no AND flagged) AS n_anomalies
FROM runs
