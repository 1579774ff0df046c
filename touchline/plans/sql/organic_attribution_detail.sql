-- Last organic visit with every lead created at or after it, or with none.
SELECT
    t.visitor_id,
    t.visit_date,
    t.source AS utm_source,
    t.medium AS utm_medium,
    t.campaign AS utm_campaign,
    l.lead_id,
    l.created_at,
    l.amount,
    l.closing_reason,
    l.status_id
FROM {{organic_last_touch}} AS t
LEFT JOIN leads AS l ON t.visitor_id = l.visitor_id
WHERE l.created_at IS NULL OR t.visit_date <= l.created_at
