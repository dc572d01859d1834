-- Per sensor, city and UTC week (Monday start): sensor median PM2.5, city median, ratio.
WITH r AS (
  SELECT sensor_id, city, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
         CAST(date_trunc('week', CAST(timezone('UTC', recorded_at) AS DATE)) AS DATE) AS week_start
  FROM aqi_clean
  WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL AND city IS NOT NULL AND recorded_at IS NOT NULL),
s AS (SELECT sensor_id, city, week_start, count(pm25) AS readings, median(pm25) AS sensor_median FROM r GROUP BY ALL),
c AS (SELECT city, week_start, median(pm25) AS city_median FROM r GROUP BY ALL)
SELECT s.sensor_id, s.city, s.week_start, s.readings, s.sensor_median, c.city_median,
       CASE WHEN c.city_median <> 0 THEN s.sensor_median / c.city_median END AS ratio
FROM s LEFT JOIN c ON s.city = c.city AND s.week_start = c.week_start
