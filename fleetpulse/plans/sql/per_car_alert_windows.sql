-- Alerts per car and UTC hour.
SELECT car_id, make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(*) AS alerts, count(*) FILTER (WHERE speed > 120) AS speed_alerts,
       max(speed) AS maximum_speed, max(rpm) AS maximum_rpm
FROM (SELECT *, epoch_us(event_time) // 3600000000 AS h FROM alerts WHERE event_time IS NOT NULL)
GROUP BY car_id, h
