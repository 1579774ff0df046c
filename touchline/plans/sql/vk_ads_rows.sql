SELECT * FROM vk_ads
