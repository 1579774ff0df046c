SELECT
    *,
    CASE WHEN (click_count) = 0 THEN NULL ELSE CAST(CAST(sign(lead_count * 100) * sign(click_count) * ((200 * abs(lead_count * 100) + abs(click_count)) // (2 * abs(click_count))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS click_to_lead,
    CASE WHEN (lead_count) = 0 THEN NULL ELSE CAST(CAST(sign(sales_count * 100) * sign(lead_count) * ((200 * abs(sales_count * 100) + abs(lead_count)) // (2 * abs(lead_count))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS lead_to_sale
FROM (
    SELECT
        lower(utm_source) AS utm_source,
        COUNT(DISTINCT visitor_id) AS click_count,
        COUNT(DISTINCT lead_id) AS lead_count,
        COUNT(CASE WHEN closing_reason = 'Успешная продажа' THEN 1 END) AS sales_count
    FROM {{paid_attribution_detail}}
    GROUP BY 1
)
