-- Flagship measures with each event id counted once (its first delivery).
WITH firsts AS (
  SELECT * FROM valid_readings
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, topic_partition, msg_offset) = 1
), first_alerts AS (
  SELECT r.event_time, r.speed, r.rpm, r.gear, k.color_name,
         CAST(sign(r.speed) * ((2 * abs(r.speed) + 30) // 60) AS INTEGER) AS expected_gear
  FROM firsts r
  JOIN cars c ON c.car_id = r.car_id
  JOIN car_models m ON m.model_id = c.model_id
  JOIN car_colors k ON k.color_id = c.color_id
)
SELECT make_timestamp(w * 60000000) AS window_start,
       make_timestamp((w + 15) * 60000000) AS window_end,
       count(*) AS num_of_rows,
       count(*) FILTER (WHERE color = 'black') AS num_of_black,
       count(*) FILTER (WHERE color = 'white') AS num_of_white,
       count(*) FILTER (WHERE color IN ('gray', 'grey', 'silver')) AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM (
  SELECT epoch_us(event_time) // 60000000 - i AS w, lower(trim(color_name, ' ')) AS color, speed, gear, rpm
  FROM first_alerts, range(15) AS r(i)
  WHERE event_time IS NOT NULL AND (speed > 120 OR gear <> expected_gear OR rpm > 6000)
)
GROUP BY w
