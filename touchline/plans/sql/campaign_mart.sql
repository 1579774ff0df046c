-- The daily campaign summary: attributed visitors per click day and UTM key,
-- with the matching paid spend.
SELECT
    s.visit_date,
    s.visitors_count,
    s.utm_source,
    s.utm_medium,
    s.utm_campaign,
    sp.total_cost,
    s.leads_count,
    s.purchases_count,
    s.revenue
FROM (
    SELECT
        visit_date, utm_source, utm_medium, utm_campaign,
        COUNT(visitor_id) AS visitors_count,
        COUNT(lead_id) AS leads_count,
        COUNT(CASE WHEN closing_reason = 'Успешная продажа' OR status_id = 142 THEN 1 END)
            AS purchases_count,
        CAST(SUM(CASE WHEN status_id = 142 THEN amount ELSE 0 END) AS BIGINT) AS revenue
    FROM {{attributed_visitors}}
    GROUP BY visit_date, utm_source, utm_medium, utm_campaign
) AS s
LEFT JOIN {{paid_spend_by_key}} AS sp
    ON s.visit_date = sp.visit_date
    AND s.utm_source = sp.utm_source
    AND s.utm_medium = sp.utm_medium
    AND s.utm_campaign = sp.utm_campaign
