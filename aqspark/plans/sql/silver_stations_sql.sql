-- SQL-variant cleaned station rows: merged by raw city and instant, scored by upper bounds.
WITH p AS (
  SELECT city, latitude, longitude, pollutant_type, pollutant_value, CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN recorded_at ELSE recorded_at || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM openaq_raw
  WHERE pollutant_type IN ('pm25', 'pm10') AND NOT isnan(pollutant_value) AND pollutant_value > 0),
w AS (
  SELECT city, ts,
         avg(TRY_CAST(CAST(pollutant_value AS VARCHAR) AS DECIMAL(38, 18))) FILTER (WHERE pollutant_type = 'pm25') AS pm25,
         avg(TRY_CAST(CAST(pollutant_value AS VARCHAR) AS DECIMAL(38, 18))) FILTER (WHERE pollutant_type = 'pm10') AS pm10,
         min(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lat
  FROM p GROUP BY city, ts),
l AS (
  SELECT p.city, p.ts, min(p.longitude) AS lon
  FROM p JOIN w ON p.city IS NOT DISTINCT FROM w.city AND p.ts IS NOT DISTINCT FROM w.ts AND p.latitude = w.lat
  WHERE p.longitude IS NOT NULL GROUP BY p.city, p.ts),
k AS (SELECT w.city, w.ts, w.pm25, w.pm10, w.lat, l.lon, CASE WHEN w.pm25 IS NULL THEN NULL ELSE coalesce((SELECT min(band_no) FROM aqi_bands WHERE w.pm25 <= c_hi), (SELECT max(band_no) FROM aqi_bands)) END AS band_no
      FROM w LEFT JOIN l ON w.city IS NOT DISTINCT FROM l.city AND w.ts IS NOT DISTINCT FROM l.ts
      WHERE w.pm25 IS NOT NULL)
SELECT 'openaq_v3' AS source, k.city, CAST(NULL AS VARCHAR) AS sensor_id, k.pm25, k.pm10, CAST(NULL AS DOUBLE) AS co2_ppm,
       CAST(round(CAST(CAST(((a.i_hi - a.i_lo) / (a.c_hi - a.c_lo) * (least(k.pm25, a.c_hi) - a.c_lo) + a.i_lo) AS VARCHAR) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS aqi_value,
       CASE WHEN k.pm25 <= 12.0 THEN 'Good' WHEN k.pm25 <= 35.4 THEN 'Moderate' WHEN k.pm25 <= 55.4 THEN 'Unhealthy for Sensitive' WHEN k.pm25 <= 150.4 THEN 'Unhealthy' WHEN k.pm25 <= 250.4 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS aqi_category, CASE WHEN k.pm25 <= 35.4 THEN 'LOW' WHEN k.pm25 <= 55.4 THEN 'MEDIUM' WHEN k.pm25 <= 250.4 THEN 'HIGH' ELSE 'CRITICAL' END AS health_risk,
       k.lat AS latitude, k.lon AS longitude, k.ts AS recorded_at
FROM k JOIN aqi_bands a ON a.band_no = k.band_no
