-- The campaign summary of all rows against that of the rows up to a week before the latest visit.
WITH cut AS (SELECT CAST(MAX(visit_date) AS DATE) - 7 AS day FROM sessions),
summary_now AS (SELECT * FROM {{campaign_mart}}),
summary_then AS (
    SELECT * FROM (
        WITH sessions AS (SELECT * FROM main.sessions WHERE CAST(visit_date AS DATE) <= (SELECT day FROM cut)),
        leads AS (SELECT * FROM main.leads WHERE CAST(created_at AS DATE) <= (SELECT day FROM cut))
        SELECT * FROM {{campaign_mart}}
    )
),
both_builds AS (
    SELECT
        coalesce(a.visit_date, b.visit_date) AS visit_date,
        coalesce(a.utm_source, b.utm_source) AS utm_source,
        coalesce(a.utm_medium, b.utm_medium) AS utm_medium,
        coalesce(a.utm_campaign, b.utm_campaign) AS utm_campaign,
        coalesce(a.visitors_count, 0) AS visitors_then,
        coalesce(b.visitors_count, 0) AS visitors_now,
        CAST(a.total_cost AS BIGINT) AS cost_then,
        CAST(b.total_cost AS BIGINT) AS cost_now,
        coalesce(a.leads_count, 0) AS leads_then,
        coalesce(b.leads_count, 0) AS leads_now,
        coalesce(a.purchases_count, 0) AS purchases_then,
        coalesce(b.purchases_count, 0) AS purchases_now,
        CASE WHEN a.visitors_count IS NULL THEN 0 ELSE a.revenue END AS revenue_then,
        CASE WHEN b.visitors_count IS NULL THEN 0 ELSE b.revenue END AS revenue_now
    FROM summary_then AS a
    FULL JOIN summary_now AS b
        ON a.visit_date = b.visit_date
        AND a.utm_source IS NOT DISTINCT FROM b.utm_source
        AND a.utm_medium IS NOT DISTINCT FROM b.utm_medium
        AND a.utm_campaign IS NOT DISTINCT FROM b.utm_campaign
)
SELECT * FROM both_builds
WHERE CAST(visit_date AS DATE) <= (SELECT day FROM cut)
    AND (
        visitors_then <> visitors_now OR leads_then <> leads_now OR purchases_then <> purchases_now
        OR cost_then IS DISTINCT FROM cost_now OR revenue_then IS DISTINCT FROM revenue_now
    )
