-- Typed readings of the raw messages whose body is a JSON object with an event id (DuckDB).
-- Integer fields take JSON integers only; other values become null. Times without offset are UTC.
SELECT event_id, event_time, car_id, speed, rpm, gear,
       topic_partition, msg_offset, broker_time, msg_key, msg_value
FROM (
  SELECT *,
    CASE json_type(j, '$.event_id')
      WHEN 'VARCHAR' THEN json_extract_string(j, '$.event_id')
      WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(j, '$.event_id') AS VARCHAR) END AS event_id,
    CASE json_type(j, '$.event_time')
      WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.event_time') AS TIMESTAMPTZ)
      WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(j, '$.event_time') AS BIGINT))
      WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(j, '$.event_time') AS BIGINT)) END AS event_time,
    CASE WHEN json_type(j, '$.car_id') IN ('UBIGINT', 'BIGINT')
      THEN TRY_CAST(CAST(json_extract(j, '$.car_id') AS VARCHAR) AS BIGINT) END AS car_id,
    CASE WHEN json_type(j, '$.speed') IN ('UBIGINT', 'BIGINT')
      THEN TRY_CAST(CAST(json_extract(j, '$.speed') AS VARCHAR) AS INTEGER) END AS speed,
    CASE WHEN json_type(j, '$.rpm') IN ('UBIGINT', 'BIGINT')
      THEN TRY_CAST(CAST(json_extract(j, '$.rpm') AS VARCHAR) AS INTEGER) END AS rpm,
    CASE WHEN json_type(j, '$.gear') IN ('UBIGINT', 'BIGINT')
      THEN TRY_CAST(CAST(json_extract(j, '$.gear') AS VARCHAR) AS INTEGER) END AS gear
  FROM (
    SELECT *, CASE WHEN json_valid(decode(msg_value)) THEN decode(msg_value) END AS j
    FROM sensor_messages
  )
  WHERE json_type(j) = 'OBJECT'
)
WHERE event_id IS NOT NULL
