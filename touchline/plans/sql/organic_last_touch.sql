-- Each visitor's last organic visit, ranked like the paid one.
SELECT visitor_id, visit_date, source, medium, campaign
FROM (
    SELECT
        *,
        ROW_NUMBER() OVER (
            PARTITION BY visitor_id
            ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST,
                     medium ASC NULLS LAST, campaign ASC NULLS LAST
        ) AS rn
    FROM sessions
    WHERE medium IN ('organic')
)
WHERE rn = 1
