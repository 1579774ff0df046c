SELECT f.visitor_id, MIN(l.created_at) AS lead,
    (epoch_us(COALESCE(MIN(l.created_at), (SELECT MAX(t) FROM (SELECT visit_date AS t FROM sessions UNION ALL SELECT created_at FROM leads))))
        - epoch_us(f.first_visit)) // 86400000000 AS days
FROM (SELECT visitor_id, MIN(visit_date) AS first_visit FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1) AS f
LEFT JOIN leads AS l ON l.visitor_id = f.visitor_id AND l.created_at >= f.first_visit
GROUP BY f.visitor_id, f.first_visit
