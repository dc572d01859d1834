-- Every sensor reading with the centroid of the exactly matching city.
SELECT r.reading_id, r.city, c.latitude, c.longitude
FROM iot_readings r LEFT JOIN city_centroids c ON r.city = c.city
