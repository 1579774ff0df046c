SELECT t.*, l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id
FROM {{paid_last_touch}} AS t
LEFT JOIN leads AS l ON t.visitor_id = l.visitor_id
