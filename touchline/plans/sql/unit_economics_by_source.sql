SELECT
    utm_source,
    CAST(c AS BIGINT) AS total_cost,
    CAST(r AS BIGINT) AS revenue,
    CASE WHEN (v) = 0 THEN NULL ELSE CAST(CAST(sign(c) * sign(v) * ((200 * abs(c) + abs(v)) // (2 * abs(v))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS cpu,
    CASE WHEN (l) = 0 THEN NULL ELSE CAST(CAST(sign(c) * sign(l) * ((200 * abs(c) + abs(l)) // (2 * abs(l))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS cpl,
    CASE WHEN (p) = 0 THEN NULL ELSE CAST(CAST(sign(c) * sign(p) * ((200 * abs(c) + abs(p)) // (2 * abs(p))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS cppu,
    CASE WHEN (c) = 0 THEN NULL ELSE CAST(CAST(sign((r - c) * 100) * sign(c) * ((200 * abs((r - c) * 100) + abs(c)) // (2 * abs(c))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS roi
FROM (
    SELECT
        utm_source,
        SUM(visitors_count) AS v, SUM(leads_count) AS l, SUM(purchases_count) AS p,
        SUM(total_cost) AS c, SUM(revenue) AS r
    FROM {{campaign_mart}}
    GROUP BY utm_source
)
