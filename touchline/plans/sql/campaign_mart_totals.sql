SELECT CAST(SUM(total_cost) AS BIGINT) AS total_cost, CAST(SUM(revenue) AS BIGINT) AS total_revenue,
       CAST(SUM(purchases_count) AS BIGINT) AS total_purchases
FROM {{campaign_mart}}
