-- Every station row's nearest centroid by squared degree distance, ties to the lowest ordinal.
WITH d AS (
  SELECT o.raw_id, c.city, c.ordinal,
         (o.latitude - c.latitude) * (o.latitude - c.latitude)
           + (o.longitude - c.longitude) * (o.longitude - c.longitude) AS dist
  FROM openaq_raw o, city_centroids c
  WHERE o.latitude IS NOT NULL AND o.longitude IS NOT NULL AND NOT isnan(o.latitude) AND NOT isnan(o.longitude)),
b AS (SELECT raw_id, city FROM d QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY dist, ordinal) = 1)
SELECT o.raw_id, o.latitude, o.longitude, b.city FROM openaq_raw o LEFT JOIN b ON o.raw_id = b.raw_id
