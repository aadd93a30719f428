-- Alerts per 15-minute window sliding by one minute (UTC epoch aligned), by color family.
SELECT make_timestamp(w * 60000000) AS window_start,
       make_timestamp((w + 15) * 60000000) AS window_end,
       count(*) AS num_of_rows,
       count(*) FILTER (WHERE color = 'black') AS num_of_black,
       count(*) FILTER (WHERE color = 'white') AS num_of_white,
       count(*) FILTER (WHERE color IN ('gray', 'grey', 'silver')) AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM (
  SELECT epoch_us(event_time) // 60000000 - i AS w, lower(trim(color_name, ' ')) AS color, speed, gear, rpm
  FROM alerts, range(15) AS r(i)
  WHERE event_time IS NOT NULL
)
GROUP BY w
