-- Visits, first source, last paid campaign, leads and revenue of every known visitor.
SELECT
    v.visitor_id, v.visits, v.active_days, v.first_visit, v.last_visit, v.first_source,
    LOWER(p.source) AS paid_source, p.medium AS paid_medium, p.campaign AS paid_campaign,
    COALESCE(s.leads, 0) AS leads, COALESCE(s.sales, 0) AS sales, COALESCE(s.revenue, 0)::BIGINT AS revenue
FROM (
    SELECT
        visitor_id, COUNT(*) AS visits, COUNT(DISTINCT visit_date::DATE) AS active_days,
        MIN(visit_date) AS first_visit, MAX(visit_date) AS last_visit,
        LOWER(FIRST(source ORDER BY visit_date NULLS LAST, source NULLS LAST) FILTER (visit_date IS NOT NULL)) AS first_source
    FROM (SELECT DISTINCT * FROM sessions WHERE visitor_id IS NOT NULL)
    GROUP BY visitor_id
) AS v
LEFT JOIN {{paid_last_touch}} AS p ON p.visitor_id = v.visitor_id
LEFT JOIN (
    SELECT visitor_id, COUNT(*) AS leads, COUNT(*) FILTER (won) AS sales, SUM(amount) AS revenue
    FROM (
        SELECT visitor_id, lead_id, COALESCE(BOOL_OR(status_id = 142), FALSE) AS won, MAX(amount) FILTER (status_id = 142) AS amount
        FROM leads WHERE lead_id IS NOT NULL GROUP BY visitor_id, lead_id
    )
    GROUP BY visitor_id
) AS s ON s.visitor_id = v.visitor_id
