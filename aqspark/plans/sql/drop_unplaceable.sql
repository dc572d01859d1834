-- Cleaned rows that have both a city and a time.
SELECT clean_id, city, recorded_at FROM aqi_clean WHERE city IS NOT NULL AND recorded_at IS NOT NULL
