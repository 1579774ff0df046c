SELECT l.*
FROM leads AS l
WHERE l.visitor_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM sessions AS s WHERE s.visitor_id = l.visitor_id)
