-- The highest-AQI cleaned reading with its advisory.
SELECT c.clean_id, c.city, c.aqi_value, c.aqi_category, c.health_risk, c.recorded_at, coalesce(a.advisory, '—') AS advisory
FROM aqi_clean c LEFT JOIN advisories a ON c.aqi_category = a.aqi_category
WHERE c.aqi_value IS NOT NULL
ORDER BY c.aqi_value DESC, c.recorded_at ASC NULLS LAST, c.city ASC NULLS LAST,
         c.sensor_id ASC NULLS LAST, c.source ASC NULLS LAST, c.clean_id
LIMIT 1
