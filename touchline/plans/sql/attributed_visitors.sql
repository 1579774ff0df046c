-- One row per paid visitor: last paid visit and its earliest later lead, as day text.
SELECT
    visitor_id,
    strftime(visit_date, '%Y-%m-%d') AS visit_date,
    lower(source) AS utm_source,
    medium AS utm_medium,
    campaign AS utm_campaign,
    lead_id,
    strftime(created_at, '%Y-%m-%d') AS created_at,
    amount,
    closing_reason,
    status_id
FROM (
    SELECT
        t.*,
        l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id,
        ROW_NUMBER() OVER (
            PARTITION BY t.visitor_id
            ORDER BY l.created_at ASC NULLS LAST, l.lead_id ASC NULLS LAST,
                     l.status_id ASC NULLS LAST, l.amount ASC NULLS LAST,
                     l.closing_reason ASC NULLS LAST
        ) AS lr
    FROM {{paid_last_touch}} AS t
    LEFT JOIN leads AS l ON t.visitor_id = l.visitor_id AND t.visit_date <= l.created_at
)
WHERE lr = 1
