-- Hourly windows every 5 minutes, speed limit 100, rpm limit 5500, one gear per 25 km/h.
WITH custom_enriched AS (
  SELECT r.event_time, r.speed, r.rpm, r.gear, k.color_name,
         CAST(sign(r.speed) * ((2 * abs(r.speed) + 25) // 50) AS INTEGER) AS expected_gear
  FROM valid_readings r
  JOIN cars c ON c.car_id = r.car_id
  JOIN car_models m ON m.model_id = c.model_id
  JOIN car_colors k ON k.color_id = c.color_id
), custom_alerts AS (
  SELECT * FROM custom_enriched WHERE speed > 100 OR gear <> expected_gear OR rpm > 5500
)
SELECT make_timestamp(w * 300000000) AS window_start,
       make_timestamp((w + 12) * 300000000) AS window_end,
       count(*) AS num_of_rows,
       count(*) FILTER (WHERE color = 'black') AS num_of_black,
       count(*) FILTER (WHERE color = 'white') AS num_of_white,
       count(*) FILTER (WHERE color IN ('gray', 'grey', 'silver')) AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM (
  SELECT epoch_us(event_time) // 300000000 - i AS w, lower(trim(color_name, ' ')) AS color, speed, gear, rpm
  FROM custom_alerts, range(12) AS r(i)
  WHERE event_time IS NOT NULL
)
GROUP BY w
