SELECT * FROM leads WHERE closing_reason = 'Успешная продажа'
