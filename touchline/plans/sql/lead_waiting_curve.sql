SELECT d.days, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE w.lead IS NOT NULL AND w.days = d.days) AS new_leads,
    1 - PRODUCT(1 - COUNT(*) FILTER (WHERE w.lead IS NOT NULL AND w.days = d.days) / COUNT(*)) OVER (ORDER BY d.days) AS share_with_lead
FROM (SELECT DISTINCT days FROM {{waiting_visitors}} WHERE lead IS NOT NULL) AS d
JOIN {{waiting_visitors}} AS w ON w.days >= d.days
GROUP BY d.days
