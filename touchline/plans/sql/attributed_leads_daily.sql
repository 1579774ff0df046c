SELECT visit_date, COUNT(lead_id) AS leads_count FROM {{attributed_visitors}} GROUP BY 1
