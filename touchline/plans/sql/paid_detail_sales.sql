SELECT CAST(SUM(CASE WHEN closing_reason = 'Успешная продажа' THEN 1 ELSE 0 END) AS BIGINT) AS successful_sales_count
FROM {{paid_attribution_detail}}
