SELECT
    lower(source) AS source,
    strftime(date_trunc('week', visit_date), '%Y-%m-%d') AS week_start,
    COUNT(DISTINCT visitor_id) AS visitor_count
FROM sessions
GROUP BY 1, 2
