SELECT paid_click_count AS click_count, lead_count, successful_sales_count, click_to_lead, lead_to_sale
FROM {{paid_funnel}}
