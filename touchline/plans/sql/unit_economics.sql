SELECT
    CASE WHEN (169140) = 0 THEN NULL ELSE CAST(CAST(sign(c) * sign(169140) * ((200 * abs(c) + abs(169140)) // (2 * abs(169140))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS cpu,
    CASE WHEN (1300) = 0 THEN NULL ELSE CAST(CAST(sign(c) * sign(1300) * ((200 * abs(c) + abs(1300)) // (2 * abs(1300))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS cpl,
    CASE WHEN (p) = 0 THEN NULL ELSE CAST(CAST(sign(c) * sign(p) * ((200 * abs(c) + abs(p)) // (2 * abs(p))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS cppu,
    CASE WHEN (c) = 0 THEN NULL ELSE CAST(CAST(sign((r - c) * 100) * sign(c) * ((200 * abs((r - c) * 100) + abs(c)) // (2 * abs(c))) AS DECIMAL(35, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) END AS roi
FROM (
    SELECT SUM(total_cost) AS c, SUM(revenue) AS r, SUM(purchases_count) AS p
    FROM {{campaign_mart}}
)
