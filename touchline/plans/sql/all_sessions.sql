SELECT visitor_id, visit_date, source, medium, campaign FROM sessions
