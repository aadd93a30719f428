-- Alerts per car.
SELECT car_id, count(*) AS alerts,
       count(*) FILTER (WHERE speed > 120) AS speed_alerts,
       count(*) FILTER (WHERE gear <> expected_gear) AS gear_alerts,
       count(*) FILTER (WHERE rpm > 6000) AS rpm_alerts,
       max(speed) AS maximum_speed, min(event_time) AS first_alert_time, max(event_time) AS last_alert_time
FROM alerts GROUP BY car_id
