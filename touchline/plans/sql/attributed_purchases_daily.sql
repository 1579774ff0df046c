SELECT visit_date, COUNT(CASE WHEN closing_reason = 'Успешная продажа' OR status_id = 142 THEN 1 END) AS purchases_count
FROM {{attributed_visitors}} GROUP BY 1
