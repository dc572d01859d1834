-- Per station: newest parseable reading with a value and arrival, hours of lag and staleness at 2025-06-01 UTC.
WITH s AS (
  SELECT location_id, count(*) AS measurements, max(CASE WHEN pollutant_value <> -999 AND NOT isnan(pollutant_value) AND regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN recorded_at ELSE recorded_at || 'Z' END AS TIMESTAMPTZ) END) AS newest_reading, max(ingested_at) AS newest_ingest
  FROM openaq_raw WHERE location_id IS NOT NULL GROUP BY location_id)
SELECT location_id, measurements, newest_reading, newest_ingest,
  (epoch_us(TIMESTAMPTZ '2025-06-01 00:00:00+00') - epoch_us(newest_reading)) / 3600000000.0 AS lag_hours,
  coalesce(newest_reading < TIMESTAMPTZ '2025-05-25 00:00:00+00', true) AS stale
FROM s
