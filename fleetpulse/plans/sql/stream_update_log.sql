-- Per micro-batch, every window it updated with the window's running totals.
WITH a AS (
  SELECT *, epoch_us(broker_time) // 60000000 AS b, epoch_us(event_time) AS et
  FROM alerts WHERE event_time IS NOT NULL
), marks AS (
  SELECT b, max(bmax) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS wm
  FROM (SELECT b, max(et) AS bmax FROM a GROUP BY b)
), counted AS (
  SELECT a.b, a.et // 60000000 - i AS w, lower(trim(color_name, ' ')) AS color, speed, gear, rpm
  FROM a JOIN marks m ON m.b = a.b, range(15) AS r(i)
  WHERE m.wm IS NULL OR (a.et // 60000000 - i + 15) * 60000000 > m.wm
), per_batch AS (
  SELECT b, w, count(*) AS n,
         count(*) FILTER (WHERE color = 'black') AS nb,
         count(*) FILTER (WHERE color = 'white') AS nw,
         count(*) FILTER (WHERE color IN ('gray', 'grey', 'silver')) AS ns,
         max(speed) AS ms, max(gear) AS mg, max(rpm) AS mr
  FROM counted GROUP BY b, w
)
SELECT make_timestamp(b * 60000000) AS batch_minute,
       make_timestamp(w * 60000000) AS window_start, make_timestamp((w + 15) * 60000000) AS window_end,
       CAST(sum(n) OVER s AS BIGINT) AS num_of_rows, CAST(sum(nb) OVER s AS BIGINT) AS num_of_black,
       CAST(sum(nw) OVER s AS BIGINT) AS num_of_white, CAST(sum(ns) OVER s AS BIGINT) AS num_of_silver,
       max(ms) OVER s AS maximum_speed, max(mg) OVER s AS maximum_gear, max(mr) OVER s AS maximum_rpm
FROM per_batch
WINDOW s AS (PARTITION BY w ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
