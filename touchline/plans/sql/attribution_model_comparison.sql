-- Brute force: every (lead, earlier paid visit) pair, ranked from both ends.
SELECT
    lower(source) AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
    COUNT(*) FILTER (from_last = 1) AS last_leads,
    COUNT(*) FILTER (from_first = 1) AS first_leads,
    CAST(SUM(1.0 / k) AS DOUBLE) AS linear_leads,
    CAST(coalesce(SUM(won) FILTER (from_last = 1), 0) AS BIGINT) AS last_revenue,
    CAST(coalesce(SUM(won) FILTER (from_first = 1), 0) AS BIGINT) AS first_revenue,
    SUM(CAST(won AS DOUBLE) / k) AS linear_revenue
FROM (
    SELECT
        l.won, v.source, v.medium, v.campaign,
        COUNT(*) OVER (PARTITION BY l.lid) AS k,
        row_number() OVER (PARTITION BY l.lid ORDER BY v.visit_date DESC, v.source NULLS LAST, v.medium, v.campaign NULLS LAST) AS from_last,
        row_number() OVER (PARTITION BY l.lid ORDER BY v.visit_date, v.source NULLS LAST, v.medium, v.campaign NULLS LAST) AS from_first
    FROM (
        SELECT
            row_number() OVER () AS lid, visitor_id, created_at,
            CASE WHEN status_id = 142 THEN coalesce(amount, 0) ELSE 0 END AS won
        FROM leads
    ) AS l
    JOIN sessions AS v
        ON v.visitor_id = l.visitor_id AND v.visit_date <= l.created_at
    WHERE v.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
)
GROUP BY 1, 2, 3
