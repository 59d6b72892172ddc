WITH stretches AS (
    SELECT *, count(*) FILTER (NOT flagged) OVER (PARTITION BY detector ORDER BY up_to) AS stretch
    FROM score_steps
)
SELECT detector, (row_number() OVER (PARTITION BY detector ORDER BY stretch))::INTEGER AS range_no,
       nullif(min(above), '-inf'::DOUBLE) AS above, nullif(max(up_to), 'inf'::DOUBLE) AS up_to
FROM stretches
WHERE flagged
GROUP BY detector, stretch
