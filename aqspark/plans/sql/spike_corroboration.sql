-- Every spike with the number of other sensors in its city within half an hour, and how many of them spike.
WITH s AS (SELECT clean_id, sensor_id, city, recorded_at, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25 FROM aqi_clean WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL),
m AS (SELECT sensor_id, median(pm25) AS med FROM s GROUP BY sensor_id),
r AS (
  SELECT s.*, coalesce(med > 0 AND pm25 >= 2 * med, false) AS spike FROM s JOIN m ON s.sensor_id = m.sensor_id
  WHERE city IS NOT NULL AND recorded_at IS NOT NULL AND pm25 IS NOT NULL),
o AS (
  SELECT a.clean_id, count(DISTINCT b.sensor_id) AS others, count(DISTINCT CASE WHEN b.spike THEN b.sensor_id END) AS spiking
  FROM r a JOIN r b ON a.city = b.city AND a.sensor_id <> b.sensor_id
    AND b.recorded_at BETWEEN a.recorded_at - INTERVAL 30 MINUTE AND a.recorded_at + INTERVAL 30 MINUTE
  WHERE a.spike GROUP BY a.clean_id)
SELECT r.clean_id, sensor_id, city, recorded_at, pm25, coalesce(others, 0) AS others, coalesce(spiking, 0) AS others_spiking,
       CASE WHEN others > 0 THEN 2 * spiking >= others END AS confirmed
FROM r LEFT JOIN o ON r.clean_id = o.clean_id WHERE spike
