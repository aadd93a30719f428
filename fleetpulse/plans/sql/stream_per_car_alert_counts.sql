-- Per car and 15-minute tumbling window, alerts kept under the one-minute watermark.
WITH a AS (
  SELECT *, epoch_us(broker_time) // 60000000 AS b, epoch_us(event_time) AS et
  FROM alerts WHERE event_time IS NOT NULL
), marks AS (
  SELECT b, max(bmax) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS wm
  FROM (SELECT b, max(et) AS bmax FROM a GROUP BY b)
)
SELECT car_id, make_timestamp(a.et // 900000000 * 900000000) AS window_start,
       make_timestamp((a.et // 900000000 + 1) * 900000000) AS window_end,
       count(*) AS alerts, max(speed) AS maximum_speed
FROM a JOIN marks m ON m.b = a.b
WHERE m.wm IS NULL OR (a.et // 900000000 + 1) * 900000000 > m.wm
GROUP BY car_id, a.et // 900000000
