-- Valid messages whose key does not name the body's car.
SELECT topic_partition, msg_offset, event_id, decode(msg_key) AS msg_key, car_id
FROM valid_readings
WHERE decode(msg_key) IS DISTINCT FROM CAST(car_id AS VARCHAR)
