SELECT campaign_date, utm_source, CAST(SUM(daily_spent) AS BIGINT) AS total_spent
FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
WHERE utm_medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
GROUP BY 1, 2
