-- Stage row counts and the seven measures over all alerts.
SELECT (SELECT count(*) FROM sensor_messages) AS raw_messages,
       (SELECT count(*) FROM valid_readings) AS valid_readings,
       (SELECT count(*) FROM enriched) AS enriched_rows,
       count(*) AS alert_rows,
       count(*) FILTER (WHERE NOT (coalesce(speed > 120, false) OR coalesce(gear <> expected_gear, false)
                                   OR coalesce(rpm > 6000, false))) AS alerts_meeting_no_rule,
       count(*) AS num_of_rows,
       count(*) FILTER (WHERE lower(trim(color_name, ' ')) = 'black') AS num_of_black,
       count(*) FILTER (WHERE lower(trim(color_name, ' ')) = 'white') AS num_of_white,
       count(*) FILTER (WHERE lower(trim(color_name, ' ')) IN ('gray', 'grey', 'silver')) AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM alerts
