SELECT
    strftime(f.first_visit, '%Y-%m-%d') AS cohort_day,
    COUNT(*) AS visitors,
    COUNT(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM leads AS l
        WHERE l.visitor_id = f.visitor_id AND l.created_at >= f.first_visit
          AND l.created_at < f.first_visit + INTERVAL 7 DAY)) AS leads_7d,
    COUNT(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM leads AS l
        WHERE l.visitor_id = f.visitor_id AND l.created_at >= f.first_visit
          AND l.created_at < f.first_visit + INTERVAL 30 DAY)) AS leads_30d
FROM (
    SELECT visitor_id, MIN(visit_date) AS first_visit
    FROM sessions
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY visitor_id
) AS f
GROUP BY 1
