-- Every cleaned reading with its category's advisory, an em dash when none.
SELECT c.clean_id, c.aqi_category, coalesce(a.advisory, '—') AS advisory
FROM aqi_clean c LEFT JOIN advisories a ON c.aqi_category = a.aqi_category
