SELECT
    lower(t.source) AS utm_source,
    t.medium AS utm_medium,
    t.campaign AS utm_campaign,
    COUNT(*) AS leads_count,
    COUNT(*) FILTER (WHERE l.status_id = 142) AS won_count,
    CAST(coalesce(SUM(CASE WHEN l.status_id = 142 THEN l.amount END), 0) AS BIGINT) AS revenue
FROM leads AS l
JOIN (
    SELECT *
    FROM (
        SELECT
            *,
            ROW_NUMBER() OVER (
                PARTITION BY visitor_id
                ORDER BY visit_date ASC NULLS LAST, source ASC NULLS LAST,
                         medium ASC NULLS LAST, campaign ASC NULLS LAST
            ) AS rn
        FROM sessions
        WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND visit_date IS NOT NULL
    )
    WHERE rn = 1
) AS t ON t.visitor_id = l.visitor_id AND t.visit_date <= l.created_at
WHERE l.created_at IS NOT NULL
GROUP BY 1, 2, 3
