-- Daily PM2.5 at grid points, from all stations within half a degree, weighted by inverse squared distance.
WITH r AS (
  SELECT latitude, longitude, CAST(timezone('UTC', recorded_at) AS DATE) AS report_date, pm25 FROM aqi_clean
  WHERE source = 'openaq_v3' AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND recorded_at IS NOT NULL AND pm25 IS NOT NULL AND NOT isnan(pm25)),
sites AS (SELECT latitude, longitude, report_date, avg(TRY_CAST(CAST(pm25 AS VARCHAR) AS DECIMAL(38, 18))) AS v FROM r GROUP BY ALL),
p AS (
  SELECT *, unnest(range(floor(latitude * 10)::BIGINT - 6, floor(latitude * 10)::BIGINT + 8)) AS lat_tenths FROM sites),
g AS (SELECT *, unnest(range(floor(longitude * 10)::BIGINT - 6, floor(longitude * 10)::BIGINT + 8)) AS lon_tenths FROM p),
d AS (SELECT *, sqrt((latitude - lat_tenths / 10) ** 2 + (longitude - lon_tenths / 10) ** 2) AS d FROM g)
SELECT report_date, lat_tenths, lon_tenths,
       coalesce(min(CASE WHEN d < 1e-6 THEN v END), sum(CASE WHEN d >= 1e-6 THEN v / (d * d) END) / sum(CASE WHEN d >= 1e-6 THEN 1 / (d * d) END)) AS pm25,
       count(*) AS sites
FROM d WHERE d <= 0.5 GROUP BY ALL
