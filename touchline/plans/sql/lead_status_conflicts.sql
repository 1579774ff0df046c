SELECT *
FROM leads
WHERE (status_id = 142 AND closing_reason IS DISTINCT FROM 'Успешная продажа')
   OR (closing_reason = 'Успешная продажа' AND status_id IS DISTINCT FROM 142)
