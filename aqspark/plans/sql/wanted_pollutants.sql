-- Station measurements of PM2.5, PM10 and CO2.
SELECT raw_id, location_id, pollutant_type, pollutant_value FROM openaq_raw
WHERE pollutant_type IN ('pm25', 'pm10', 'co2')
