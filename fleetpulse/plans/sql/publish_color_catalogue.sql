-- The color catalogue as stored.
SELECT color_id, color_name FROM car_colors
