-- Each broker position once.
SELECT CAST(broker_time AS DATE) AS broker_date, topic, topic_partition, msg_offset, broker_time, msg_key, msg_value
FROM sensor_messages
QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset) = 1
