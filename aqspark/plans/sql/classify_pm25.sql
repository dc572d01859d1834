-- Labels of each reading's PM2.5 by closed bands, holes to the top band.
WITH r AS (SELECT reading_id, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25 FROM iot_readings),
b AS (SELECT reading_id, pm25, CASE WHEN r.pm25 IS NULL THEN NULL ELSE coalesce((SELECT min(band_no) FROM aqi_bands WHERE greatest(r.pm25, 0.0) BETWEEN c_lo AND c_hi), (SELECT max(band_no) FROM aqi_bands)) END AS band_no FROM r)
SELECT b.reading_id, b.pm25, a.category AS aqi_category, a.severity, a.health_risk
FROM b LEFT JOIN aqi_bands a ON a.band_no = b.band_no
