SELECT COUNT(DISTINCT visitor_id) AS visitors, COUNT(DISTINCT lead_id) AS leads FROM {{paid_attribution_detail}}
