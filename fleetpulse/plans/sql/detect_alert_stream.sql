-- Alerts as published on the alert stream (times cut to the millisecond).
SELECT event_id, date_trunc('millisecond', event_time) AS event_time, car_id, speed, rpm, gear, driver_id,
       brand_name, model_name, color_name, expected_gear
FROM alerts
