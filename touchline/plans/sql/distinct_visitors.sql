SELECT COUNT(DISTINCT visitor_id) AS visitors_count FROM sessions
