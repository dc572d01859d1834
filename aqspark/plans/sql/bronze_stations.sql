-- Long station Bronze rows from landed pages and responses.
WITH pg AS (SELECT page_id, fetched_at, country, from_json(body, '{"results":[{"id":"BIGINT","name":"VARCHAR","locality":"VARCHAR","country":{"code":"VARCHAR"},"coordinates":{"latitude":"DOUBLE","longitude":"DOUBLE"},"sensors":[{"id":"BIGINT","parameter":{"name":"VARCHAR","units":"VARCHAR"}}]}]}') AS doc
       FROM station_pages WHERE json_valid(body)),
pe AS (SELECT page_id, fetched_at, country, doc, unnest(range(coalesce(len(doc.results), 0))) AS pos FROM pg),
entries AS (SELECT page_id, fetched_at, country, pos, doc.results[pos + 1] AS s FROM pe),
named AS (SELECT * FROM entries WHERE s.id IS NOT NULL),
latest AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY fetched_at DESC NULLS LAST, page_id DESC, pos DESC) = 1),
stations AS (
  SELECT s.id AS location_id, s.name AS station_name,
         coalesce(nullif(s.locality, ''), s.name) AS city,
         coalesce(nullif(s.country.code, ''), country) AS country_code,
         s.coordinates.latitude AS latitude, s.coordinates.longitude AS longitude, s.sensors AS sensors
  FROM latest),
se AS (SELECT location_id, sensors, unnest(range(coalesce(len(sensors), 0))) AS spos FROM stations),
sensor_rows AS (SELECT location_id, sensors[spos + 1].id AS sensor_id, sensors[spos + 1].parameter.name AS pollutant,
                       sensors[spos + 1].parameter.units AS unit, spos FROM se),
sensor_list AS (SELECT location_id, sensor_id, pollutant, unit FROM sensor_rows WHERE sensor_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id ORDER BY spos DESC) = 1),
ld AS (SELECT DISTINCT location_id, fetched_at, http_status, body FROM latest_docs WHERE http_status = 200 AND json_valid(body)),
lp AS (SELECT location_id, fetched_at, from_json(body, '{"results":[{"sensorsId":"BIGINT","sensors_id":"BIGINT","value":"DOUBLE","datetime":{"utc":"VARCHAR","local":"VARCHAR"}}]}') AS doc FROM ld),
lx AS (SELECT location_id, fetched_at, doc, unnest(range(coalesce(len(doc.results), 0))) AS pos FROM lp),
meas AS (SELECT location_id, fetched_at, CAST(pos AS INTEGER) AS pos,
                doc.results[pos + 1].sensorsId AS sensors_id_raw, doc.results[pos + 1].sensors_id AS sensors_id_alt,
                doc.results[pos + 1].value AS value, doc.results[pos + 1].datetime.utc AS utc,
                doc.results[pos + 1].datetime.local AS local
         FROM lx),
mres AS (SELECT *, coalesce(nullif(sensors_id_raw, 0), sensors_id_alt) AS sensor_id,
                coalesce(nullif(utc, ''), local) AS time_text FROM meas)
SELECT m.location_id, m.sensor_id, m.fetched_at, s.station_name, s.city, s.country_code, s.latitude, s.longitude,
       l.pollutant AS pollutant_type, m.value AS pollutant_value, l.unit, m.time_text AS recorded_at
FROM mres m JOIN sensor_list l ON m.location_id = l.location_id AND m.sensor_id = l.sensor_id
JOIN stations s ON m.location_id = s.location_id
WHERE l.pollutant IN ('pm25', 'pm10', 'co2')
