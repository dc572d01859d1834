-- Cleaned PM2.5 under the three one-decimal rounding rules.
SELECT clean_id, pm25,
  CAST(printf('%.1f', pm25) AS DOUBLE) AS r_exact,
  round_even(pm25 * 10, 0) / 10 AS r_scaled,
  CAST(round(CAST(CAST(pm25 AS VARCHAR) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS r_half_up
FROM aqi_clean WHERE pm25 IS NOT NULL
