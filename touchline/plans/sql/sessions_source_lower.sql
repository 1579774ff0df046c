SELECT visitor_id, source, lower(source) AS source_lower FROM sessions
