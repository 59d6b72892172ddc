-- Always twenty passes: once the assignment repeats, further passes change nothing.
WITH RECURSIVE used AS (
    SELECT temperature FROM stored_results WHERE temperature BETWEEN -55 AND 125
),
passes AS (
    SELECT 0 AS pass_no, regime_no, centre::DOUBLE AS centre, 0::BIGINT AS n_readings,
           NULL::DOUBLE AS min_temperature, NULL::DOUBLE AS max_temperature
    FROM (VALUES (1, 10), (2, 30), (3, 55)) AS starts(regime_no, centre)
    UNION ALL
    SELECT pass_no + 1, regime_no, coalesce(avg(member), centre), count(member), min(member),
           max(member)
    FROM (
        SELECT pass_no, regime_no, centre,
               CASE WHEN rank() OVER (
                   PARTITION BY temperature ORDER BY abs(temperature - centre), regime_no
               ) = 1 THEN temperature END AS member
        FROM passes LEFT JOIN used ON true
        WHERE pass_no < 20
    )
    GROUP BY pass_no, regime_no, centre
)
SELECT * EXCLUDE (pass_no) FROM passes WHERE pass_no = 20
