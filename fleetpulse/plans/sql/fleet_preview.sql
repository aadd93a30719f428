-- First 20 fleet rows by car id.
SELECT car_id, driver_id, model_id, color_id FROM cars ORDER BY car_id LIMIT 20
