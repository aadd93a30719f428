-- Window totals over a stop and restart at 2026-03-04T00:00Z broker time.
WITH a AS (
  SELECT *, CASE WHEN broker_time < TIMESTAMPTZ '2026-03-04 00:00:00+00' THEN 0 ELSE 1 END AS b,
         epoch_us(event_time) AS et
  FROM alerts WHERE event_time IS NOT NULL
), marks AS (
  SELECT b, max(bmax) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS wm
  FROM (SELECT b, max(et) AS bmax FROM a GROUP BY b)
), counted AS (
  SELECT a.et // 60000000 - i AS w, lower(trim(color_name, ' ')) AS color, speed, gear, rpm
  FROM a JOIN marks m ON m.b = a.b, range(15) AS r(i)
  WHERE m.wm IS NULL OR (a.et // 60000000 - i + 15) * 60000000 > m.wm
)
SELECT make_timestamp(w * 60000000) AS window_start, make_timestamp((w + 15) * 60000000) AS window_end,
       count(*) AS num_of_rows,
       count(*) FILTER (WHERE color = 'black') AS num_of_black,
       count(*) FILTER (WHERE color = 'white') AS num_of_white,
       count(*) FILTER (WHERE color IN ('gray', 'grey', 'silver')) AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM counted GROUP BY w
