SELECT visitor_id, strftime(visit_date, '%Y-%m-%d') AS v_date, COUNT(*) AS visits
FROM sessions
WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
GROUP BY 1, 2
HAVING COUNT(*) >= 50
