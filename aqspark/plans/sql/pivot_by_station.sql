-- Mean PM2.5 and PM10 per station and parsed instant; a NULL key drops the row.
WITH p AS (
  SELECT location_id, station_name, city, country_code,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         pollutant_type, pollutant_value, CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN recorded_at ELSE recorded_at || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM openaq_raw
  WHERE pollutant_type IN ('pm25', 'pm10') AND NOT isnan(pollutant_value) AND pollutant_value > 0)
SELECT location_id, station_name, city, country_code, latitude, longitude, ts AS recorded_at,
       avg(TRY_CAST(CAST(pollutant_value AS VARCHAR) AS DECIMAL(38, 18))) FILTER (WHERE pollutant_type = 'pm25') AS pm25,
       avg(TRY_CAST(CAST(pollutant_value AS VARCHAR) AS DECIMAL(38, 18))) FILTER (WHERE pollutant_type = 'pm10') AS pm10
FROM p
WHERE location_id IS NOT NULL AND station_name IS NOT NULL AND city IS NOT NULL AND country_code IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND ts IS NOT NULL
GROUP BY location_id, station_name, city, country_code, latitude, longitude, ts
