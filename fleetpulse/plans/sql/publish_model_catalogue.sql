-- The model catalogue as stored.
SELECT model_id, car_brand, car_model FROM car_models
