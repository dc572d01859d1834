-- Sensor rows of the six hours up to the newest sensor reading, spikes marked.
WITH s AS (SELECT clean_id, sensor_id, pm25, aqi_value, recorded_at FROM aqi_clean WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL),
m AS (SELECT sensor_id, median(pm25) AS median_pm25 FROM s GROUP BY sensor_id),
n AS (SELECT max(recorded_at) AS newest FROM s)
SELECT s.clean_id, s.recorded_at, s.sensor_id, s.aqi_value,
       coalesce(m.median_pm25 > 0 AND s.pm25 >= 2 * m.median_pm25, false) AS is_anomaly
FROM s LEFT JOIN m ON s.sensor_id = m.sensor_id, n
WHERE s.recorded_at >= n.newest - INTERVAL 6 HOUR AND s.recorded_at <= n.newest
