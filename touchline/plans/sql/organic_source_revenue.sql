SELECT utm_source AS source, COUNT(DISTINCT visitor_id) AS visitors_count, CAST(SUM(amount) AS BIGINT) AS overall_revenue
FROM {{organic_attribution_detail}}
GROUP BY utm_source
ORDER BY overall_revenue DESC NULLS LAST
