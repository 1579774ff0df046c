SELECT visit_date, utm_source, CAST(SUM(total_cost) AS BIGINT) AS overall_cost, CAST(SUM(revenue) AS BIGINT) AS overall_revenue
FROM {{campaign_mart}}
WHERE utm_source IN ('yandex', 'vk')
GROUP BY 1, 2
