-- Every reading stamped with the run clock.
SELECT reading_id, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS loaded_at FROM iot_readings
