-- Row counts of the four layers.
SELECT 'sensor_bronze' AS layer, count(*) AS row_count FROM iot_readings
UNION ALL SELECT 'station_bronze', count(*) FROM openaq_raw
UNION ALL SELECT 'cleaned', count(*) FROM aqi_clean
UNION ALL SELECT 'daily', count(*) FROM (
  SELECT DISTINCT city, CAST(timezone('UTC', recorded_at) AS DATE) FROM aqi_clean
  WHERE city IS NOT NULL AND recorded_at IS NOT NULL)
