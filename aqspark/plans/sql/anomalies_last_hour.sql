-- Flagged spikes in the hour up to the newest sensor reading.
WITH s AS (SELECT clean_id, sensor_id, pm25, recorded_at FROM aqi_clean WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL),
m AS (SELECT sensor_id, median(pm25) AS median_pm25 FROM s GROUP BY sensor_id),
f AS (SELECT s.recorded_at, coalesce(m.median_pm25 > 0 AND s.pm25 >= 2 * m.median_pm25, false) AS is_anomaly
      FROM s LEFT JOIN m ON s.sensor_id = m.sensor_id),
n AS (SELECT max(recorded_at) AS newest FROM s)
SELECT n.newest, n.newest - INTERVAL 1 HOUR AS cutoff,
       (SELECT count(*) FROM f WHERE is_anomaly AND recorded_at >= n.newest - INTERVAL 1 HOUR AND recorded_at <= n.newest) AS anomalies
FROM n
