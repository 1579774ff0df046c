SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign FROM sessions
