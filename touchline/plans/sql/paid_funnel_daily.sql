SELECT
    strftime(visit_date, '%Y-%m-%d') AS v_date,
    COUNT(DISTINCT visitor_id) AS click_count,
    COUNT(DISTINCT lead_id) AS lead_count,
    COUNT(CASE WHEN closing_reason = 'Успешная продажа' THEN 1 END) AS sales_count
FROM {{paid_attribution_detail}}
GROUP BY 1
