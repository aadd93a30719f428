-- Rows and distinct keys per dimension table.
SELECT 'car_models' AS table_name, count(*) AS row_count, count(DISTINCT model_id) AS distinct_keys FROM car_models
UNION ALL SELECT 'car_colors', count(*), count(DISTINCT color_id) FROM car_colors
UNION ALL SELECT 'cars', count(*), count(DISTINCT car_id) FROM cars
