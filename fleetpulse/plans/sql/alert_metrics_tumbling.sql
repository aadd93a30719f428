-- Alerts per 15-minute tumbling window.
SELECT make_timestamp(w * 900000000) AS window_start,
       make_timestamp((w + 1) * 900000000) AS window_end,
       count(*) AS num_of_rows,
       count(*) FILTER (WHERE color = 'black') AS num_of_black,
       count(*) FILTER (WHERE color = 'white') AS num_of_white,
       count(*) FILTER (WHERE color IN ('gray', 'grey', 'silver')) AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM (
  SELECT epoch_us(event_time) // 900000000 AS w, lower(trim(color_name, ' ')) AS color, speed, gear, rpm
  FROM alerts WHERE event_time IS NOT NULL
)
GROUP BY w
