SELECT
    utm_source, utm_medium, utm_campaign,
    CAST(c AS BIGINT) AS total_cost,
    CAST(r AS BIGINT) AS revenue,
    CASE WHEN (c) = 0 THEN NULL ELSE CAST(CAST(sign((r - c) * 100) * sign(c) * ((200 * abs((r - c) * 100) + abs(c)) // (2 * abs(c))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS roi
FROM (
    SELECT utm_source, utm_medium, utm_campaign, SUM(total_cost) AS c, SUM(revenue) AS r
    FROM {{campaign_mart}}
    GROUP BY 1, 2, 3
)
