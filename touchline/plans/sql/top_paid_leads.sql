-- The ten largest attributed leads.
SELECT *
FROM {{paid_attribution_detail}}
ORDER BY
    amount DESC NULLS LAST, visit_date ASC NULLS LAST, utm_source ASC NULLS LAST,
    utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST, visitor_id ASC NULLS LAST,
    lead_id ASC NULLS LAST, created_at ASC NULLS LAST, closing_reason ASC NULLS LAST,
    status_id ASC NULLS LAST
LIMIT 10
