SELECT * FROM leads WHERE status_id = '142'
