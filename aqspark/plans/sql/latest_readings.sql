-- The 25 most recent cleaned readings with a full tie-break.
SELECT clean_id, recorded_at, city, sensor_id, source, pm25, aqi_value, aqi_category, health_risk
FROM aqi_clean
ORDER BY recorded_at DESC NULLS LAST, city ASC NULLS LAST, sensor_id ASC NULLS LAST,
         source ASC NULLS LAST, pm25 ASC NULLS LAST, aqi_value ASC NULLS LAST,
         aqi_category ASC NULLS LAST, health_risk ASC NULLS LAST, clean_id
LIMIT 25
