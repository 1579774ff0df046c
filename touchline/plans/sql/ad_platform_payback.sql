SELECT
    utm_source,
    CAST(SUM(visitors_count) AS BIGINT) AS visitors_count,
    CAST(SUM(total_cost) AS BIGINT) AS total_cost,
    CAST(SUM(revenue) AS BIGINT) AS total_revenue
FROM {{campaign_mart}}
WHERE utm_source IN ('yandex', 'vk')
GROUP BY 1
