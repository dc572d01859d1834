-- Sensor readings with both PM2.5 and an AQI value (NaN counts as missing).
SELECT reading_id, pm25, aqi_value FROM iot_readings
WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND aqi_value IS NOT NULL AND NOT isnan(aqi_value)
