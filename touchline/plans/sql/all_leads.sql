SELECT visitor_id, lead_id, created_at, amount, closing_reason, status_id FROM leads
