-- Sensor readings whose PM2.5, CO2 and humidity lie in range, bounds included.
SELECT reading_id, pm25, co2_ppm, humidity_pct FROM iot_readings
WHERE NOT isnan(pm25) AND pm25 BETWEEN 0 AND 500
  AND NOT isnan(co2_ppm) AND co2_ppm BETWEEN 400 AND 2000
  AND NOT isnan(humidity_pct) AND humidity_pct BETWEEN 0 AND 100
