-- Broker positions landed more than once.
SELECT topic_partition, msg_offset, count(*) AS copies,
       count(DISTINCT (msg_key, msg_value, topic, topic_partition, msg_offset, broker_time)) = 1 AS identical
FROM sensor_messages GROUP BY topic_partition, msg_offset HAVING count(*) >= 2
