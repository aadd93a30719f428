-- Distinct cars per catalogue model and color.
SELECT c.model_id, c.color_id, m.car_brand, m.car_model, k.color_name, count(DISTINCT c.car_id) AS cars
FROM cars c JOIN car_models m ON m.model_id = c.model_id JOIN car_colors k ON k.color_id = c.color_id
GROUP BY ALL
