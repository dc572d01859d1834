-- Cleaned rows from the sensor feed with a sensor id.
SELECT clean_id, sensor_id, recorded_at FROM aqi_clean WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL
