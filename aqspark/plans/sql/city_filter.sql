-- Cleaned rows of the sample city choice.
SELECT clean_id, city FROM aqi_clean WHERE city IN ('Aldermoor', 'Lévanne')
