SELECT source, v_date, visitors, usual, spread, ABS(visitors - usual) > 5 * spread AS is_anomaly
FROM (
    SELECT *, GREATEST(MEDIAN(ABS(visitors - usual)) OVER (PARTITION BY source), 1) AS spread
    FROM (
        SELECT *, MEDIAN(visitors) OVER (PARTITION BY source, DAYOFWEEK(v_date)) AS usual
        FROM (
            SELECT s.source, d.v_date, COUNT(DISTINCT v.visitor_id) AS visitors
            FROM (SELECT DISTINCT LOWER(source) AS source FROM sessions WHERE visit_date IS NOT NULL) AS s
            CROSS JOIN (
                SELECT UNNEST(GENERATE_SERIES(MIN(visit_date)::DATE, MAX(visit_date)::DATE, INTERVAL 1 DAY))::DATE AS v_date FROM sessions
            ) AS d
            LEFT JOIN sessions AS v ON LOWER(v.source) IS NOT DISTINCT FROM s.source AND v.visit_date::DATE = d.v_date
            GROUP BY s.source, d.v_date
        )
    )
)
