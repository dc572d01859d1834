-- Labels of each reading's PM2.5 by upper band bounds alone.
SELECT reading_id, pm25, CASE WHEN pm25 <= 12.0 THEN 'Good' WHEN pm25 <= 35.4 THEN 'Moderate' WHEN pm25 <= 55.4 THEN 'Unhealthy for Sensitive' WHEN pm25 <= 150.4 THEN 'Unhealthy' WHEN pm25 <= 250.4 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS aqi_category, CASE WHEN pm25 <= 35.4 THEN 'LOW' WHEN pm25 <= 55.4 THEN 'MEDIUM' WHEN pm25 <= 250.4 THEN 'HIGH' ELSE 'CRITICAL' END AS health_risk
FROM iot_readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25)
