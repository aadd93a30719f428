-- Event ids on several valid messages.
SELECT event_id, count(*) AS copies,
       count(DISTINCT (topic_partition, msg_offset)) AS distinct_positions,
       count(DISTINCT msg_value) AS distinct_bodies,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM valid_readings GROUP BY event_id HAVING count(*) >= 2
