-- One map point per city and coordinate pair.
SELECT city, latitude, longitude, avg(TRY_CAST(CAST(aqi_value AS VARCHAR) AS DECIMAL(38, 18))) AS avg_aqi, count(*) AS readings
FROM aqi_clean WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY city, latitude, longitude
