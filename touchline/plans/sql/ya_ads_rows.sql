SELECT * FROM ya_ads
