-- Display bucket of every cleaned reading's AQI; NULL or NaN in bucket 0.
SELECT clean_id, aqi_value,
  CAST(CASE WHEN aqi_value IS NULL OR isnan(aqi_value) THEN 0 WHEN aqi_value <= 50 THEN 1
       WHEN aqi_value <= 100 THEN 2 WHEN aqi_value <= 150 THEN 3 WHEN aqi_value <= 200 THEN 4
       WHEN aqi_value <= 300 THEN 5 ELSE 6 END AS INTEGER) AS display_band
FROM aqi_clean
