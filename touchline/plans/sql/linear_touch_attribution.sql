-- Brute force: every (lead, earlier paid visit) pair, each weighted 1 / k.
SELECT
    utm_source, utm_medium, utm_campaign,
    SUM(1.0 / k) AS credited_leads,
    SUM(won * 1.0 / k) AS credited_revenue
FROM (
    SELECT
        l.lid, l.won, lower(v.source) AS utm_source, v.medium AS utm_medium, v.campaign AS utm_campaign,
        COUNT(*) OVER (PARTITION BY l.lid) AS k
    FROM (
        SELECT
            row_number() OVER () AS lid, visitor_id, created_at,
            CASE WHEN status_id = 142 THEN coalesce(amount, 0) ELSE 0 END AS won
        FROM leads
        WHERE visitor_id IS NOT NULL AND created_at IS NOT NULL
    ) AS l
    JOIN sessions AS v
        ON v.visitor_id = l.visitor_id AND v.visit_date <= l.created_at
    WHERE v.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
)
GROUP BY 1, 2, 3
