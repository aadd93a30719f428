-- Valid readings with their broker position.
SELECT event_id, event_time, car_id, speed, rpm, gear, topic_partition, msg_offset, broker_time
FROM valid_readings
