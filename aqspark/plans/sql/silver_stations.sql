-- Cleaned station rows: positive particulates widened per station and instant, scored, snapped to the nearest city.
WITH p AS (
  SELECT location_id, station_name, city, country_code,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         pollutant_type, pollutant_value, CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN recorded_at ELSE recorded_at || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM openaq_raw
  WHERE pollutant_type IN ('pm25', 'pm10') AND NOT isnan(pollutant_value) AND pollutant_value > 0),
w AS (
  SELECT location_id, station_name, city, country_code, latitude, longitude, ts,
         avg(TRY_CAST(CAST(pollutant_value AS VARCHAR) AS DECIMAL(38, 18))) FILTER (WHERE pollutant_type = 'pm25') AS pm25,
         avg(TRY_CAST(CAST(pollutant_value AS VARCHAR) AS DECIMAL(38, 18))) FILTER (WHERE pollutant_type = 'pm10') AS pm10,
         row_number() OVER () AS gid
  FROM p
  WHERE location_id IS NOT NULL AND station_name IS NOT NULL AND city IS NOT NULL AND country_code IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND ts IS NOT NULL
  GROUP BY location_id, station_name, city, country_code, latitude, longitude, ts),
wb AS (SELECT w.*, CASE WHEN w.pm25 IS NULL THEN NULL ELSE coalesce((SELECT min(band_no) FROM aqi_bands WHERE greatest(w.pm25, 0.0) BETWEEN c_lo AND c_hi), (SELECT max(band_no) FROM aqi_bands)) END AS band_no FROM w),
ws AS (SELECT wb.*, CASE WHEN wb.pm25 IS NULL THEN NULL ELSE CAST(printf('%.1f', (a.i_hi - a.i_lo) / (a.c_hi - a.c_lo) * (least(greatest(wb.pm25, 0.0), a.c_hi) - a.c_lo) + a.i_lo) AS DOUBLE) END AS aqi_value FROM wb LEFT JOIN aqi_bands a ON a.band_no = wb.band_no),
wi AS (SELECT ws.*, CASE WHEN ws.aqi_value IS NULL THEN NULL ELSE coalesce((SELECT min(band_no) FROM aqi_bands WHERE ws.aqi_value BETWEEN i_lo AND i_hi), (SELECT max(band_no) FROM aqi_bands)) END AS iband FROM ws),
near AS (
  SELECT wi.gid, c.city FROM wi, city_centroids c
  QUALIFY row_number() OVER (PARTITION BY wi.gid ORDER BY
    (wi.latitude - c.latitude) * (wi.latitude - c.latitude) + (wi.longitude - c.longitude) * (wi.longitude - c.longitude), c.ordinal) = 1),
stations AS (
  SELECT 'openaq_v3' AS source, near.city, CAST(NULL AS VARCHAR) AS sensor_id, wi.pm25, wi.pm10, CAST(NULL AS DOUBLE) AS co2_ppm,
         wi.aqi_value, a.category AS aqi_category, a.health_risk, wi.latitude, wi.longitude, wi.ts AS recorded_at
  FROM wi JOIN near ON wi.gid = near.gid LEFT JOIN aqi_bands a ON a.band_no = wi.iband)
SELECT * FROM stations
