-- The daily layer built from both Bronze feeds through the cleaned layer.
WITH v AS (SELECT * FROM iot_readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND aqi_value IS NOT NULL AND NOT isnan(aqi_value) AND pm25 BETWEEN 0 AND 500 AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm BETWEEN 400 AND 2000 AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct) AND humidity_pct BETWEEN 0 AND 100
      QUALIFY row_number() OVER (PARTITION BY sensor_id, recorded_at ORDER BY reading_id DESC) = 1),
vb AS (SELECT v.*, CASE WHEN v.pm25 IS NULL THEN NULL ELSE coalesce((SELECT min(band_no) FROM aqi_bands WHERE greatest(v.pm25, 0.0) BETWEEN c_lo AND c_hi), (SELECT max(band_no) FROM aqi_bands)) END AS band_no FROM v),
sensors AS (
  SELECT vb.reading_id, 'iot_simulator' AS source, vb.city, vb.sensor_id, vb.pm25, vb.pm10, vb.co2_ppm, vb.aqi_value,
         a.category AS aqi_category, a.health_risk, c.latitude, c.longitude, CASE WHEN regexp_full_match(vb.recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(vb.recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN vb.recorded_at ELSE vb.recorded_at || 'Z' END AS TIMESTAMPTZ) END AS recorded_at
  FROM vb JOIN aqi_bands a ON a.band_no = vb.band_no LEFT JOIN city_centroids c ON vb.city = c.city),
p AS (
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
  FROM wi JOIN near ON wi.gid = near.gid LEFT JOIN aqi_bands a ON a.band_no = wi.iband),
silver AS (SELECT source, city, sensor_id, pm25, pm10, co2_ppm, aqi_value, aqi_category, health_risk, latitude, longitude, recorded_at FROM sensors UNION ALL SELECT source, city, sensor_id, pm25, pm10, co2_ppm, aqi_value, aqi_category, health_risk, latitude, longitude, recorded_at FROM stations),
base AS (
  SELECT city, CAST(timezone('UTC', recorded_at) AS DATE) AS report_date, aqi_value, pm25, co2_ppm, health_risk
  FROM silver WHERE city IS NOT NULL AND recorded_at IS NOT NULL ),
rc AS (SELECT city, report_date, health_risk, count(*) AS n FROM base WHERE health_risk IS NOT NULL GROUP BY ALL),
dom AS (SELECT city, report_date, health_risk FROM rc
        QUALIFY row_number() OVER (PARTITION BY city, report_date ORDER BY n DESC, health_risk) = 1),
agg AS (SELECT city, report_date, avg(TRY_CAST(CAST(aqi_value AS VARCHAR) AS DECIMAL(38, 18))) AS avg_aqi, max(aqi_value) AS max_aqi, min(aqi_value) AS min_aqi,
               avg(TRY_CAST(CAST(pm25 AS VARCHAR) AS DECIMAL(38, 18))) AS avg_pm25, avg(TRY_CAST(CAST(co2_ppm AS VARCHAR) AS DECIMAL(38, 18))) AS avg_co2, count(*) AS reading_count
        FROM base GROUP BY city, report_date),
daily AS (
  SELECT a.city, a.report_date,
    round_even(a.avg_aqi * 10, 0) / 10 AS avg_aqi, round_even(a.max_aqi * 10, 0) / 10 AS max_aqi,
    round_even(a.min_aqi * 10, 0) / 10 AS min_aqi, round_even(a.avg_pm25 * 10, 0) / 10 AS avg_pm25,
    round_even(a.avg_co2 * 10, 0) / 10 AS avg_co2, d.health_risk AS dominant_risk, a.reading_count
  FROM agg a LEFT JOIN dom d ON a.city = d.city AND a.report_date = d.report_date)
SELECT * FROM daily
