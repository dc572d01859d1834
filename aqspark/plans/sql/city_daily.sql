-- Daily layer: per city and UTC day, measures rounded as x*10 to nearest even then /10.
WITH base AS (
  SELECT city, CAST(timezone('UTC', recorded_at) AS DATE) AS report_date, aqi_value, pm25, co2_ppm, health_risk
  FROM aqi_clean WHERE city IS NOT NULL AND recorded_at IS NOT NULL),
rc AS (SELECT city, report_date, health_risk, count(*) AS n FROM base WHERE health_risk IS NOT NULL GROUP BY ALL),
dom AS (SELECT city, report_date, health_risk FROM rc
        QUALIFY row_number() OVER (PARTITION BY city, report_date ORDER BY n DESC, health_risk) = 1),
agg AS (SELECT city, report_date, avg(TRY_CAST(CAST(aqi_value AS VARCHAR) AS DECIMAL(38, 18))) AS avg_aqi, max(aqi_value) AS max_aqi, min(aqi_value) AS min_aqi,
               avg(TRY_CAST(CAST(pm25 AS VARCHAR) AS DECIMAL(38, 18))) AS avg_pm25, avg(TRY_CAST(CAST(co2_ppm AS VARCHAR) AS DECIMAL(38, 18))) AS avg_co2, count(*) AS reading_count
        FROM base GROUP BY city, report_date)
SELECT a.city, a.report_date,
  round_even(a.avg_aqi * 10, 0) / 10 AS avg_aqi, round_even(a.max_aqi * 10, 0) / 10 AS max_aqi,
  round_even(a.min_aqi * 10, 0) / 10 AS min_aqi, round_even(a.avg_pm25 * 10, 0) / 10 AS avg_pm25,
  round_even(a.avg_co2 * 10, 0) / 10 AS avg_co2, d.health_risk AS dominant_risk, a.reading_count
FROM agg a LEFT JOIN dom d ON a.city = d.city AND a.report_date = d.report_date
