-- Valid sensor readings, last delivery per (sensor, sent time text).
SELECT reading_id, sensor_id, recorded_at FROM iot_readings
WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND aqi_value IS NOT NULL AND NOT isnan(aqi_value) AND pm25 BETWEEN 0 AND 500 AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm BETWEEN 400 AND 2000 AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct) AND humidity_pct BETWEEN 0 AND 100
QUALIFY row_number() OVER (PARTITION BY sensor_id, recorded_at ORDER BY reading_id DESC) = 1
