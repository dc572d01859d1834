-- PM2.5 scored with the SQL variant: upper bounds alone, no lower clamp, half-up on the shortest text.
WITH r AS (SELECT reading_id, pm25 FROM iot_readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25)),
b AS (SELECT reading_id, pm25, CASE WHEN r.pm25 IS NULL THEN NULL ELSE coalesce((SELECT min(band_no) FROM aqi_bands WHERE r.pm25 <= c_hi), (SELECT max(band_no) FROM aqi_bands)) END AS band_no FROM r)
SELECT b.reading_id, b.pm25, CAST(round(CAST(CAST(((a.i_hi - a.i_lo) / (a.c_hi - a.c_lo) * (least(b.pm25, a.c_hi) - a.c_lo) + a.i_lo) AS VARCHAR) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS aqi
FROM b JOIN aqi_bands a ON a.band_no = b.band_no
