-- Expected gear of every valid reading and whether the gear matches it.
SELECT topic_partition, msg_offset, event_id, speed, gear,
       CAST(sign(speed) * ((2 * abs(speed) + 30) // 60) AS INTEGER) AS expected_gear,
       gear = CAST(sign(speed) * ((2 * abs(speed) + 30) // 60) AS INTEGER) AS gear_matches
FROM valid_readings
