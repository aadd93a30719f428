-- Alert rows.
SELECT event_id, event_time, car_id, speed, rpm, gear, driver_id, brand_name, model_name, color_name, expected_gear
FROM alerts
