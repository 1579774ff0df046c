SELECT
    lead_id,
    CASE WHEN closing_reason = 'Успешная продажа' OR status_id = 142 THEN 1 END AS purchase,
    CASE WHEN status_id = 142 THEN amount ELSE 0 END AS revenue
FROM leads
