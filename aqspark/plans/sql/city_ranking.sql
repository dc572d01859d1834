-- Cities ranked by the unweighted mean of live daily average AQI.
WITH daily AS (
  SELECT city, CAST(timezone('UTC', recorded_at) AS DATE) AS report_date, avg(TRY_CAST(CAST(aqi_value AS VARCHAR) AS DECIMAL(38, 18))) AS avg_aqi
  FROM aqi_clean WHERE city IS NOT NULL AND recorded_at IS NOT NULL GROUP BY 1, 2),
m AS (SELECT city, avg(TRY_CAST(CAST(avg_aqi AS VARCHAR) AS DECIMAL(38, 18))) AS avg_aqi FROM daily GROUP BY city)
SELECT city, avg_aqi, CAST(row_number() OVER (ORDER BY avg_aqi ASC NULLS LAST, city) AS INTEGER) AS rank FROM m
