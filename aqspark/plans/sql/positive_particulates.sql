-- Station PM2.5 / PM10 measurements with a value strictly above zero.
SELECT raw_id, pollutant_type, pollutant_value FROM openaq_raw
WHERE pollutant_type IN ('pm25', 'pm10') AND NOT isnan(pollutant_value) AND pollutant_value > 0
