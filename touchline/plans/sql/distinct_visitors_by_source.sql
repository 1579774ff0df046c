SELECT lower(source) AS source, visitor_count
FROM (SELECT source, COUNT(DISTINCT visitor_id) AS visitor_count FROM sessions GROUP BY source)
ORDER BY visitor_count DESC
