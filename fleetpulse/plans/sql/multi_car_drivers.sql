-- Drivers with two or more cars.
SELECT driver_id, count(DISTINCT car_id) AS cars, list(DISTINCT car_id ORDER BY car_id) AS car_ids
FROM cars WHERE driver_id IS NOT NULL
GROUP BY driver_id HAVING count(DISTINCT car_id) >= 2
