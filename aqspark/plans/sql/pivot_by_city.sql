-- Mean PM2.5 and PM10 per raw city text and parsed instant, smallest coordinate pair.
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
  WHERE p.longitude IS NOT NULL GROUP BY p.city, p.ts)
SELECT w.city, w.ts AS recorded_at, w.pm25, w.pm10, w.lat AS latitude, l.lon AS longitude
FROM w LEFT JOIN l ON w.city IS NOT DISTINCT FROM l.city AND w.ts IS NOT DISTINCT FROM l.ts
WHERE w.pm25 IS NOT NULL
