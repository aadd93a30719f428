-- Drivers ranked by alerts.
SELECT driver_id, alerts, cars, maximum_speed,
       CAST(dense_rank() OVER (ORDER BY alerts DESC) AS INTEGER) AS alert_rank
FROM (SELECT driver_id, count(*) AS alerts, count(DISTINCT car_id) AS cars, max(speed) AS maximum_speed
      FROM alerts WHERE driver_id IS NOT NULL GROUP BY driver_id)
