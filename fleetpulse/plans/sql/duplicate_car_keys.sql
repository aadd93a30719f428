-- Car ids on several fleet rows and the readings they multiply.
SELECT d.car_id, d.copies, d.identical, coalesce(r.n, 0) AS multiplied_readings
FROM (SELECT car_id, count(*) AS copies,
             count(DISTINCT (car_id, driver_id, model_id, color_id)) = 1 AS identical
      FROM cars GROUP BY car_id HAVING count(*) >= 2) d
LEFT JOIN (SELECT car_id, count(*) AS n FROM valid_readings GROUP BY car_id) r ON r.car_id = d.car_id
