-- Mean AQI and PM2.5 per city and UTC hour of day.
SELECT city, CAST(hour(timezone('UTC', recorded_at)) AS INTEGER) AS hour_utc,
       avg(TRY_CAST(CAST(aqi_value AS VARCHAR) AS DECIMAL(38, 18))) AS avg_aqi, avg(TRY_CAST(CAST(pm25 AS VARCHAR) AS DECIMAL(38, 18))) AS avg_pm25, count(*) AS readings
FROM aqi_clean WHERE city IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY 1, 2
