-- SQL-variant daily layer: NULL keys grouped, the three means rounded half away from zero.
WITH base AS (
  SELECT city, CAST(timezone('UTC', recorded_at) AS DATE) AS report_date, aqi_value, pm25, co2_ppm, health_risk
  FROM aqi_clean),
rc AS (SELECT city, report_date, health_risk, count(*) AS n FROM base WHERE health_risk IS NOT NULL GROUP BY ALL),
dom AS (SELECT city, report_date, health_risk FROM rc
        QUALIFY row_number() OVER (PARTITION BY city, report_date ORDER BY n DESC, health_risk) = 1),
agg AS (SELECT city, report_date, avg(TRY_CAST(CAST(aqi_value AS VARCHAR) AS DECIMAL(38, 18))) AS avg_aqi, max(aqi_value) AS max_aqi, min(aqi_value) AS min_aqi,
               avg(TRY_CAST(CAST(pm25 AS VARCHAR) AS DECIMAL(38, 18))) AS avg_pm25, avg(TRY_CAST(CAST(co2_ppm AS VARCHAR) AS DECIMAL(38, 18))) AS avg_co2, count(*) AS reading_count
        FROM base GROUP BY city, report_date)
SELECT a.city, a.report_date,
  CAST(round(CAST(CAST(a.avg_aqi AS VARCHAR) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_aqi, a.max_aqi, a.min_aqi,
  CAST(round(CAST(CAST(a.avg_pm25 AS VARCHAR) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_pm25,
  CAST(round(CAST(CAST(a.avg_co2 AS VARCHAR) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_co2,
  d.health_risk AS dominant_risk, a.reading_count
FROM agg a LEFT JOIN dom d ON a.city IS NOT DISTINCT FROM d.city AND a.report_date IS NOT DISTINCT FROM d.report_date
