-- Spend and attributed revenue of each campaign, added up over its days.
SELECT *, revenue_so_far >= spent_so_far AS paid_back
FROM (
    SELECT
        utm_source, utm_medium, utm_campaign, day,
        SUM(spent) OVER so_far AS spent_so_far, SUM(revenue) OVER so_far AS revenue_so_far
    FROM (
        SELECT utm_source, utm_medium, utm_campaign, day, SUM(spent) AS spent, SUM(revenue) AS revenue
        FROM (
            SELECT utm_source, utm_medium, utm_campaign, campaign_date::DATE AS day, COALESCE(daily_spent, 0) AS spent, 0 AS revenue
            FROM {{paid_spend_rows}}
            UNION ALL
            SELECT utm_source, utm_medium, utm_campaign, created_at::DATE, 0, COALESCE(amount, 0)
            FROM {{attributed_visitors}}
            WHERE status_id = 142
        )
        WHERE utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL AND day IS NOT NULL
        GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY utm_source, utm_medium, utm_campaign ORDER BY day)
)
