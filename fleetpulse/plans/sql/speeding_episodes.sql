-- Runs of speeding readings per car with no gap over two seconds.
WITH e AS (
  SELECT car_id, event_id, epoch_us(event_time) AS t, speed, coalesce(speed > 120, false) AS fast
  FROM enriched WHERE event_time IS NOT NULL
), f AS (
  SELECT *, lag(fast) OVER w AS prev_fast, lag(t) OVER w AS prev_t
  FROM e WINDOW w AS (PARTITION BY car_id ORDER BY t, event_id)
), g AS (
  SELECT *, sum(CASE WHEN fast AND (prev_fast IS NULL OR NOT prev_fast OR t - prev_t > 2000000) THEN 1 ELSE 0 END)
              OVER (PARTITION BY car_id ORDER BY t, event_id ROWS UNBOUNDED PRECEDING) AS episode
  FROM f
)
SELECT car_id, make_timestamp(min(t)) AS episode_start, make_timestamp(max(t)) AS episode_end,
       count(*) AS readings, max(speed) AS maximum_speed
FROM g WHERE fast GROUP BY car_id, episode
