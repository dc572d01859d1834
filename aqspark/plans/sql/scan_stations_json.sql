-- Station list of all landed pages, newest entry per station id.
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
                QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id ORDER BY spos DESC) = 1)
SELECT s.id AS location_id, s.name AS station_name, s.locality AS locality, s.country.code AS country_code,
       s.coordinates.latitude AS latitude, s.coordinates.longitude AS longitude,
       CAST(coalesce(len(s.sensors), 0) AS BIGINT) AS n_sensors, page_id
FROM latest
