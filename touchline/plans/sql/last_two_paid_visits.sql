SELECT *
FROM (
    SELECT
        visitor_id, visit_date, source, medium, campaign,
        ROW_NUMBER() OVER (
            PARTITION BY visitor_id
            ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST,
                     medium ASC NULLS LAST, campaign ASC NULLS LAST
        ) AS rn
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
)
WHERE rn <= 2
