-- Sessions per car split by five minutes of silence.
WITH e AS (
  SELECT car_id, epoch_us(event_time) AS t, speed,
         coalesce(speed > 120 OR gear <> expected_gear OR rpm > 6000, false) AS is_alert
  FROM enriched WHERE event_time IS NOT NULL
), f AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w >= 300000000 THEN 1 ELSE 0 END AS new_session
  FROM e WINDOW w AS (PARTITION BY car_id ORDER BY t)
), g AS (
  SELECT *, sum(new_session) OVER (PARTITION BY car_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT car_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 300000000) AS session_end,
       count(*) AS readings, count(*) FILTER (WHERE is_alert) AS alerts, max(speed) AS maximum_speed
FROM g GROUP BY car_id, sid
