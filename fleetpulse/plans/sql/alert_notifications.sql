-- One notification per car, then silence for 15 minutes; followed step by step.
SELECT * FROM (
WITH RECURSIVE a AS MATERIALIZED (
  SELECT car_id, epoch_us(event_time) AS t, driver_id, speed, speed > 120 AS s, gear <> expected_gear AS g, rpm > 6000 AS r
  FROM alerts WHERE event_time IS NOT NULL
), n AS (
  SELECT car_id, min(t) AS t FROM a GROUP BY car_id
  UNION ALL
  SELECT n.car_id, min(a.t) AS t FROM n JOIN a ON a.car_id = n.car_id AND a.t >= n.t + 900000000 GROUP BY n.car_id
)
SELECT n.car_id, make_timestamp(n.t) AS notified_at, max(driver_id) AS driver_id, count(*) AS alerts,
       count(*) FILTER (WHERE s) AS speed_alerts, count(*) FILTER (WHERE g) AS gear_alerts,
       count(*) FILTER (WHERE r) AS rpm_alerts, max(speed) AS maximum_speed
FROM n JOIN a ON a.car_id = n.car_id AND a.t >= n.t AND a.t < n.t + 900000000
GROUP BY n.car_id, n.t
)
