-- Grouped by the raw source, labelled with the lower-cased one.
SELECT lower(source) AS source, v_date, visitor_count
FROM (
    SELECT source, strftime(visit_date, '%Y-%m-%d') AS v_date, COUNT(DISTINCT visitor_id) AS visitor_count
    FROM sessions
    GROUP BY source, strftime(visit_date, '%Y-%m-%d')
)
ORDER BY v_date ASC NULLS LAST
