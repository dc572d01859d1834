-- Labels of each reading's AQI value by closed index bands, unmatched to the top band.
WITH r AS (SELECT reading_id, CASE WHEN isnan(aqi_value) THEN NULL ELSE aqi_value END AS aqi_value FROM iot_readings),
b AS (SELECT reading_id, aqi_value, CASE WHEN r.aqi_value IS NULL THEN NULL ELSE coalesce((SELECT min(band_no) FROM aqi_bands WHERE r.aqi_value BETWEEN i_lo AND i_hi), (SELECT max(band_no) FROM aqi_bands)) END AS band_no FROM r)
SELECT b.reading_id, b.aqi_value, a.category AS aqi_category, a.severity, a.health_risk
FROM b LEFT JOIN aqi_bands a ON a.band_no = b.band_no
