SELECT visit_date, utm_source, utm_medium, utm_campaign, total_cost, revenue,
       CASE WHEN (total_cost) = 0 THEN NULL ELSE CAST(CAST(sign((revenue - total_cost) * 100) * sign(total_cost) * ((200 * abs((revenue - total_cost) * 100) + abs(total_cost)) // (2 * abs(total_cost))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS roi
FROM {{campaign_mart}}
