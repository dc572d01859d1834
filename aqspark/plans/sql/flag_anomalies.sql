-- Sensor rows flagged against the exact per-sensor median PM2.5.
WITH s AS (SELECT clean_id, sensor_id, pm25 FROM aqi_clean WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL),
m AS (SELECT sensor_id, median(pm25) AS median_pm25 FROM s GROUP BY sensor_id)
SELECT s.clean_id, s.sensor_id, s.pm25, m.median_pm25,
       coalesce(m.median_pm25 > 0 AND s.pm25 >= 2 * m.median_pm25, false) AS is_anomaly
FROM s LEFT JOIN m ON s.sensor_id = m.sensor_id
