-- Paid spend per feed, UTM key and day, both feeds stacked.
SELECT utm_source, utm_medium, utm_campaign, CAST(SUM(daily_spent) AS BIGINT) AS total_cost,
       strftime(campaign_date, '%Y-%m-%d') AS campaign_date
FROM vk_ads
WHERE utm_medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
GROUP BY utm_source, utm_medium, utm_campaign, vk_ads.campaign_date
UNION ALL
SELECT utm_source, utm_medium, utm_campaign, CAST(SUM(daily_spent) AS BIGINT) AS total_cost,
       strftime(campaign_date, '%Y-%m-%d') AS campaign_date
FROM ya_ads
WHERE utm_medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
GROUP BY utm_source, utm_medium, utm_campaign, ya_ads.campaign_date
