-- Cleaned sensor rows: checks, last delivery per key, labels from PM2.5, centroid, parsed time.
WITH v AS (SELECT * FROM iot_readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND aqi_value IS NOT NULL AND NOT isnan(aqi_value) AND pm25 BETWEEN 0 AND 500 AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm BETWEEN 400 AND 2000 AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct) AND humidity_pct BETWEEN 0 AND 100
      QUALIFY row_number() OVER (PARTITION BY sensor_id, recorded_at ORDER BY reading_id DESC) = 1),
vb AS (SELECT v.*, CASE WHEN v.pm25 IS NULL THEN NULL ELSE coalesce((SELECT min(band_no) FROM aqi_bands WHERE greatest(v.pm25, 0.0) BETWEEN c_lo AND c_hi), (SELECT max(band_no) FROM aqi_bands)) END AS band_no FROM v),
sensors AS (
  SELECT vb.reading_id, 'iot_simulator' AS source, vb.city, vb.sensor_id, vb.pm25, vb.pm10, vb.co2_ppm, vb.aqi_value,
         a.category AS aqi_category, a.health_risk, c.latitude, c.longitude, CASE WHEN regexp_full_match(vb.recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(vb.recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN vb.recorded_at ELSE vb.recorded_at || 'Z' END AS TIMESTAMPTZ) END AS recorded_at
  FROM vb JOIN aqi_bands a ON a.band_no = vb.band_no LEFT JOIN city_centroids c ON vb.city = c.city)
SELECT * FROM sensors
