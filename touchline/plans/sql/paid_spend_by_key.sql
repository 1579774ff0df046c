-- Paid spend of both feeds per day text and UTM key.
SELECT
    strftime(campaign_date, '%Y-%m-%d') AS visit_date,
    utm_source,
    utm_medium,
    utm_campaign,
    CAST(SUM(daily_spent) AS BIGINT) AS total_cost
FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
WHERE utm_medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
GROUP BY 1, 2, 3, 4
