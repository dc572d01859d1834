-- Distinct cities in code-point order.
SELECT city, CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS position
FROM (SELECT DISTINCT city FROM aqi_clean WHERE city IS NOT NULL)
