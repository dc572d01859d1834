-- Band of each reading: above the previous band's upper bound, up to its own.
WITH r AS (SELECT reading_id, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25 FROM iot_readings)
SELECT reading_id, pm25, CASE WHEN r.pm25 IS NULL THEN NULL ELSE coalesce((SELECT min(band_no) FROM aqi_bands WHERE r.pm25 <= c_hi), (SELECT max(band_no) FROM aqi_bands)) END AS band_no FROM r
