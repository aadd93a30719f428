-- Registered cars without a valid reading.
SELECT DISTINCT car_id, driver_id, model_id, color_id FROM cars c
WHERE NOT EXISTS (SELECT 1 FROM valid_readings r WHERE r.car_id = c.car_id)
