-- Raw messages that cannot become a reading, with the reason.
SELECT topic_partition, msg_offset, broker_time, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_object'
            ELSE 'missing_event_id' END AS reason
FROM (SELECT *, CASE WHEN json_valid(decode(msg_value)) THEN decode(msg_value) END AS j FROM sensor_messages)
WHERE j IS NULL OR json_type(j) <> 'OBJECT'
   OR coalesce(json_type(j, '$.event_id'), 'NULL') = 'NULL'
