-- Every reading's PM2.5 scored with the pipeline's band rule, rounded on the exact binary value.
WITH r AS (SELECT reading_id, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25 FROM iot_readings),
b AS (SELECT reading_id, pm25, CASE WHEN r.pm25 IS NULL THEN NULL ELSE coalesce((SELECT min(band_no) FROM aqi_bands WHERE greatest(r.pm25, 0.0) BETWEEN c_lo AND c_hi), (SELECT max(band_no) FROM aqi_bands)) END AS band_no FROM r)
SELECT b.reading_id, b.pm25, CASE WHEN b.pm25 IS NULL THEN NULL ELSE CAST(printf('%.1f', (a.i_hi - a.i_lo) / (a.c_hi - a.c_lo) * (least(greatest(b.pm25, 0.0), a.c_hi) - a.c_lo) + a.i_lo) AS DOUBLE) END AS aqi
FROM b LEFT JOIN aqi_bands a ON a.band_no = b.band_no
