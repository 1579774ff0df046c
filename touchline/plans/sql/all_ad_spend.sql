SELECT 'vk_ads' AS feed, * FROM vk_ads
UNION ALL
SELECT 'ya_ads' AS feed, * FROM ya_ads
