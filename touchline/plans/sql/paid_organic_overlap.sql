SELECT
    COUNT(*) FILTER (WHERE paid) AS paid_visitors,
    COUNT(*) FILTER (WHERE organic) AS organic_visitors,
    COUNT(*) FILTER (WHERE paid AND organic) AS both_visitors
FROM (
    SELECT
        visitor_id,
        bool_or(coalesce(medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social'), false)) AS paid,
        bool_or(coalesce(medium = 'organic', false)) AS organic
    FROM sessions
    WHERE visitor_id IS NOT NULL
    GROUP BY visitor_id
)
