SELECT visit_date, CAST(SUM(CASE WHEN status_id = 142 THEN amount ELSE 0 END) AS BIGINT) AS revenue
FROM {{attributed_visitors}} GROUP BY 1
