-- Each source's spend on every day with visits, against organic visitors some days later.
WITH days AS (
    SELECT
        CAST(visit_date AS DATE) AS day,
        COUNT(DISTINCT CASE WHEN medium = 'organic' THEN visitor_id END) AS visitors
    FROM sessions
    WHERE visit_date IS NOT NULL
    GROUP BY 1
),
spend AS (
    SELECT lower(utm_source) AS utm_source, campaign_date, coalesce(daily_spent, 0) AS spent
    FROM {{paid_spend_rows}}
),
pairs AS (
    SELECT s.utm_source, g.lag_days, d.day, later.visitors, coalesce(SUM(p.spent), 0) AS spent
    FROM (SELECT DISTINCT utm_source FROM spend) AS s
    CROSS JOIN (SELECT unnest(range(0, 8)) AS lag_days) AS g
    CROSS JOIN days AS d
    JOIN days AS later ON later.day = d.day + CAST(g.lag_days AS INTEGER)
    LEFT JOIN spend AS p ON p.utm_source IS NOT DISTINCT FROM s.utm_source AND p.campaign_date = d.day
    GROUP BY ALL
)
SELECT
    utm_source, lag_days, COUNT(*) AS days,
    CASE
        WHEN COUNT(DISTINCT spent) > 1 AND COUNT(DISTINCT visitors) > 1
        THEN corr(CAST(spent AS DOUBLE), CAST(visitors AS DOUBLE))
    END AS correlation
FROM pairs
GROUP BY 1, 2
