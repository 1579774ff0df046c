SELECT lower(source) AS source, strftime(visit_date, '%Y-%m') AS month, COUNT(DISTINCT visitor_id) AS visitor_count
FROM sessions
GROUP BY 1, 2
