SELECT column_name, row_count, null_count, row_count - distinct_rows AS repeat_rows
FROM (
    SELECT
        COUNT(*) AS row_count,
        (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sessions)) AS distinct_rows,
        COUNT(*) FILTER (WHERE visitor_id IS NULL) AS visitor_id,
        COUNT(*) FILTER (WHERE visit_date IS NULL) AS visit_date,
        COUNT(*) FILTER (WHERE source IS NULL) AS source,
        COUNT(*) FILTER (WHERE medium IS NULL) AS medium,
        COUNT(*) FILTER (WHERE campaign IS NULL) AS campaign
    FROM sessions
)
UNPIVOT (null_count FOR column_name IN (visitor_id, visit_date, source, medium, campaign))
