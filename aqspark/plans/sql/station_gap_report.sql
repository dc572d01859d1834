-- Per station, the longest stretch between two usable times that are over an hour apart.
WITH usable AS (
  SELECT DISTINCT location_id, CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(recorded_at, '(Z|[+-]\d{2}:\d{2})$') THEN recorded_at ELSE recorded_at || 'Z' END AS TIMESTAMPTZ) END AS ts FROM openaq_raw
  WHERE location_id IS NOT NULL AND pollutant_type IN ('pm25', 'pm10') AND pollutant_value > 0 AND NOT isnan(pollutant_value)),
times AS (SELECT * FROM usable WHERE ts IS NOT NULL),
steps AS (SELECT *, lag(ts) OVER (PARTITION BY location_id ORDER BY ts) AS before FROM times),
gaps AS (
  SELECT location_id, before AS gap_start, ts AS gap_end FROM steps WHERE ts - before > INTERVAL 60 MINUTE
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ts - before DESC, before) = 1),
counts AS (SELECT location_id, count(*) AS n FROM times GROUP BY location_id)
SELECT s.location_id, coalesce(n, 0) AS usable_times, gap_start, gap_end,
       CASE WHEN n > 0 THEN coalesce((epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000, 0) END AS gap_hours
FROM (SELECT DISTINCT location_id FROM openaq_raw WHERE location_id IS NOT NULL) s
LEFT JOIN counts c ON s.location_id = c.location_id LEFT JOIN gaps g ON s.location_id = g.location_id
