SELECT visitor_id, visit_date, source, medium, campaign FROM sessions WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
