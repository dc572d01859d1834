-- Cleaned rows per feed.
SELECT count(*) FILTER (WHERE source = 'iot_simulator') AS sensor_rows,
       count(*) FILTER (WHERE source = 'openaq_v3') AS station_rows
FROM aqi_clean
