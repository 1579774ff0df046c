-- The fifteen campaign days with the most revenue.
SELECT *
FROM {{campaign_mart}}
ORDER BY
    revenue DESC NULLS LAST, visit_date ASC NULLS LAST, visitors_count DESC NULLS LAST,
    utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST
LIMIT 15
