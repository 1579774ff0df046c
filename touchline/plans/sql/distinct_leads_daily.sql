SELECT strftime(created_at, '%Y-%m-%d') AS created_date, COUNT(DISTINCT lead_id) AS lead_count
FROM leads
GROUP BY 1
