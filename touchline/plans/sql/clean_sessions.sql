-- Distinct visits in plain spelling, with the first reason not to use them.
SELECT DISTINCT
    visitor_id, visit_date, lower(trim(source, ' ')) AS source, lower(trim(medium, ' ')) AS medium, campaign,
    CASE
        WHEN visitor_id IS NULL THEN 'no visitor'
        WHEN visit_date IS NULL THEN 'no time'
        WHEN visitor_id IN (
            SELECT visitor_id FROM sessions
            WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
            GROUP BY visitor_id, CAST(visit_date AS DATE)
            HAVING COUNT(*) >= 50
        ) THEN 'automated'
    END AS problem
FROM sessions
