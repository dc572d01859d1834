-- Each sensor's NowCast per UTC hour with its index and category.
WITH h AS (
  SELECT sensor_id, epoch_us(recorded_at) // 3600000000 AS n, avg(TRY_CAST(CAST(greatest(pm25, 0) AS VARCHAR) AS DECIMAL(38, 18)))::DOUBLE AS c FROM aqi_clean
  WHERE source = 'iot_simulator' AND sensor_id IS NOT NULL AND recorded_at IS NOT NULL AND pm25 IS NOT NULL AND NOT isnan(pm25) GROUP BY ALL),
p AS (SELECT a.sensor_id, a.n, a.n - b.n AS age, b.c FROM h a JOIN h b ON a.sensor_id = b.sensor_id AND b.n BETWEEN a.n - 11 AND a.n),
w AS (SELECT sensor_id, n, CASE WHEN max(c) > 0 THEN greatest(min(c) / max(c), 0.5) ELSE 1 END AS w FROM p GROUP BY ALL),
v AS (
  SELECT p.sensor_id, p.n, CASE WHEN bool_or(age IN (1, 2)) THEN sum(w ** age * c) / sum(w ** age) END AS v
  FROM p JOIN w ON p.sensor_id = w.sensor_id AND p.n = w.n GROUP BY ALL),
b AS (SELECT *, coalesce((SELECT min(band_no) FROM aqi_bands WHERE c_hi >= v), 6) AS band_no FROM v)
SELECT sensor_id, make_timestamptz(n * 3600000000) AS hour, v AS nowcast_pm25,
       (i_hi - i_lo) / (c_hi - c_lo) * (CASE WHEN v < c_hi THEN v WHEN v >= c_hi THEN c_hi END - c_lo) + i_lo AS aqi_value,
       CASE WHEN v IS NOT NULL THEN category END AS aqi_category
FROM b JOIN aqi_bands a ON a.band_no = b.band_no
