-- Paid spend keys that no campaign-summary row matches, or with a NULL part.
SELECT k.campaign_date, k.utm_source, k.utm_medium, k.utm_campaign, k.total_spent
FROM (
    SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(SUM(daily_spent) AS BIGINT) AS total_spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    WHERE utm_medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    GROUP BY 1, 2, 3, 4
) AS k
WHERE NOT EXISTS (
    SELECT 1 FROM {{campaign_mart}} AS m
    WHERE m.visit_date = strftime(k.campaign_date, '%Y-%m-%d')
      AND m.utm_source = k.utm_source
      AND m.utm_medium = k.utm_medium
      AND m.utm_campaign = k.utm_campaign
)
