-- Each event id once: its earliest delivery.
SELECT event_id, event_time, car_id, speed, rpm, gear, broker_time
FROM valid_readings
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, topic_partition, msg_offset) = 1
