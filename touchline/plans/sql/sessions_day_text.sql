SELECT visitor_id, visit_date, strftime(visit_date, '%Y-%m-%d') AS v_date FROM sessions
