-- Sensors at least twice or at most half their city's weekly median for three calendar weeks in a row or longer.
WITH r AS (
  SELECT sensor_id, city, pm25, CAST(date_trunc('week', CAST(timezone('UTC', recorded_at) AS DATE)) AS DATE) AS week
  FROM aqi_clean WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL AND city IS NOT NULL AND recorded_at IS NOT NULL
    AND pm25 IS NOT NULL AND NOT isnan(pm25)),
c AS (SELECT city, week, median(pm25) AS m FROM r GROUP BY ALL),
s AS (SELECT sensor_id, city, week, median(pm25) AS m FROM r GROUP BY ALL),
d AS (
  SELECT s.sensor_id, s.city, s.week, CASE WHEN s.m >= 2 * c.m THEN 'high' WHEN 2 * s.m <= c.m THEN 'low' END AS direction
  FROM s JOIN c ON s.city = c.city AND s.week = c.week WHERE c.m > 0),
runs AS (
  SELECT *, week - 7 * (row_number() OVER (PARTITION BY sensor_id, city, direction ORDER BY week))::INT AS run FROM d WHERE direction IS NOT NULL)
SELECT sensor_id, city, direction, min(week) AS first_week, max(week) AS last_week, count(*) AS weeks
FROM runs GROUP BY sensor_id, city, direction, run HAVING count(*) >= 3
