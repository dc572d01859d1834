-- UTC calendar date of every cleaned reading.
SELECT clean_id, recorded_at, CAST(timezone('UTC', recorded_at) AS DATE) AS report_date FROM aqi_clean
