-- Total readings and mean PM2.5 of the cleaned layer.
SELECT count(*) AS total_readings, avg(TRY_CAST(CAST(pm25 AS VARCHAR) AS DECIMAL(38, 18))) AS avg_pm25 FROM aqi_clean
