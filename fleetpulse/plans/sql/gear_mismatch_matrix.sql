-- Actual gear against expected gear.
SELECT expected_gear, gear, count(*) AS readings, expected_gear = gear AS is_match
FROM enriched WHERE gear IS NOT NULL AND expected_gear IS NOT NULL
GROUP BY expected_gear, gear
