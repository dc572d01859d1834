-- Sensor PM2.5 corrected by the least-squares line from the sensor's daily means to those of its city's stations.
WITH r AS (SELECT clean_id, source, sensor_id, city, CAST(timezone('UTC', recorded_at) AS DATE) AS day, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25 FROM aqi_clean),
x AS (SELECT sensor_id, city, day, avg(TRY_CAST(CAST(pm25 AS VARCHAR) AS DECIMAL(38, 18))) AS x FROM r WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL AND pm25 IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
y AS (SELECT city, day, avg(TRY_CAST(CAST(pm25 AS VARCHAR) AS DECIMAL(38, 18))) AS y FROM r WHERE source = 'openaq_v3' AND pm25 IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
f AS (
  SELECT sensor_id, x.city, count(*) AS n, regr_slope(y, x) AS a, regr_intercept(y, x) AS b, min(x) < max(x) AS varies
  FROM x JOIN y ON x.city = y.city AND x.day = y.day GROUP BY ALL),
g AS (SELECT sensor_id, city, n, CASE WHEN n >= 10 AND varies AND a > 0 THEN a END AS slope, CASE WHEN n >= 10 AND varies AND a > 0 THEN b END AS intercept FROM f)
SELECT clean_id, r.sensor_id, r.city, pm25, coalesce(n, 0) AS paired_days, slope, intercept,
       CASE WHEN slope IS NULL OR pm25 IS NULL THEN pm25 ELSE greatest(slope * pm25 + intercept, 0) END AS calibrated_pm25
FROM r LEFT JOIN g ON r.sensor_id = g.sensor_id AND r.city = g.city WHERE source = 'iot_simulator' AND r.sensor_id IS NOT NULL
