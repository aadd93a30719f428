-- How often each rule fires among alerts.
SELECT count(*) AS alert_rows,
       count(*) FILTER (WHERE speed > 120) AS speed_rule,
       count(*) FILTER (WHERE gear <> expected_gear) AS gear_rule,
       count(*) FILTER (WHERE rpm > 6000) AS rpm_rule,
       count(*) FILTER (WHERE CAST(coalesce(speed > 120, false) AS INT) + CAST(coalesce(gear <> expected_gear, false) AS INT)
                              + CAST(coalesce(rpm > 6000, false) AS INT) >= 2) AS several_rules
FROM alerts
