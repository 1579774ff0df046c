SELECT visitor_id, MIN(visit_date) AS session_start, MAX(visit_date) AS session_end, COUNT(*) AS visits,
    FIRST(source ORDER BY place) AS entry_source,
    FIRST(medium ORDER BY place) AS entry_medium,
    FIRST(campaign ORDER BY place) AS entry_campaign
FROM (
    SELECT *, SUM(starts) OVER (PARTITION BY visitor_id ORDER BY place) AS session
    FROM (
        SELECT *,
            COALESCE(visit_date - LAG(visit_date) OVER visits > INTERVAL 30 MINUTE, TRUE)::INT AS starts,
            ROW_NUMBER() OVER visits AS place
        FROM sessions
        WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
        WINDOW visits AS (PARTITION BY visitor_id ORDER BY visit_date, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST)
    )
)
GROUP BY visitor_id, session
