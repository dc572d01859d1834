-- Cleaned rows at or after the run clock minus seven days.
SELECT clean_id, recorded_at FROM aqi_clean WHERE recorded_at >= TIMESTAMPTZ '2025-05-25 00:00:00+00'
