-- Each city's most frequent health risk, ties alphabetical, with its count.
WITH cities AS (SELECT DISTINCT city FROM aqi_clean WHERE city IS NOT NULL),
rc AS (SELECT city, health_risk, count(*) AS n FROM aqi_clean WHERE city IS NOT NULL AND health_risk IS NOT NULL GROUP BY ALL),
dom AS (SELECT city, health_risk, n FROM rc QUALIFY row_number() OVER (PARTITION BY city ORDER BY n DESC, health_risk) = 1)
SELECT c.city, d.health_risk AS dominant_risk, coalesce(d.n, 0) AS risk_rows
FROM cities c LEFT JOIN dom d ON c.city = d.city
