-- The fleet table as stored.
SELECT car_id, driver_id, model_id, color_id FROM cars
