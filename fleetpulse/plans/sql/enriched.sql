-- Valid readings joined to cars, models and colors; expected gear = speed / 30 rounded half away from zero.
SELECT r.event_id, r.event_time, r.car_id, r.speed, r.rpm, r.gear, c.driver_id,
       m.car_brand AS brand_name, m.car_model AS model_name, k.color_name,
       CAST(sign(r.speed) * ((2 * abs(r.speed) + 30) // 60) AS INTEGER) AS expected_gear,
       r.topic_partition, r.msg_offset, r.broker_time
FROM valid_readings r
JOIN cars c ON c.car_id = r.car_id
JOIN car_models m ON m.model_id = c.model_id
JOIN car_colors k ON k.color_id = c.color_id
