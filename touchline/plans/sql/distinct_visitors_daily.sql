SELECT strftime(visit_date, '%Y-%m-%d') AS v_date, COUNT(DISTINCT visitor_id) AS visitors_count
FROM sessions
GROUP BY 1
