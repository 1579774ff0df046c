SELECT COUNT(DISTINCT lead_id) AS lead_count FROM leads
