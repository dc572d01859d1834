-- Percentage of cleaned rows with CRITICAL risk.
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE health_risk = 'CRITICAL') / count(*) END AS critical_pct
FROM aqi_clean
