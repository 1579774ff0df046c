SELECT
    *,
    CASE WHEN (free_click_count) = 0 THEN NULL ELSE CAST(CAST(sign(lead_count * 100) * sign(free_click_count) * ((200 * abs(lead_count * 100) + abs(free_click_count)) // (2 * abs(free_click_count))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS click_to_lead,
    CASE WHEN (lead_count) = 0 THEN NULL ELSE CAST(CAST(sign(successful_sales_count * 100) * sign(lead_count) * ((200 * abs(successful_sales_count * 100) + abs(lead_count)) // (2 * abs(lead_count))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS lead_to_sale
FROM (
    SELECT
        COUNT(DISTINCT visitor_id) AS free_click_count,
        COUNT(DISTINCT lead_id) AS lead_count,
        CAST(SUM(CASE WHEN closing_reason = 'Успешная продажа' THEN 1 ELSE 0 END) AS BIGINT)
            AS successful_sales_count
    FROM {{organic_attribution_detail}}
)
