-- Missing and out-of-range values per decoded field.
WITH f(field, is_null, out_of_range) AS (
  SELECT 'event_time', event_time IS NULL, coalesce(event_time > broker_time, false) FROM valid_readings
  UNION ALL SELECT 'car_id', car_id IS NULL, coalesce(car_id NOT BETWEEN 1000000 AND 9999999, false) FROM valid_readings
  UNION ALL SELECT 'speed', speed IS NULL, coalesce(speed NOT BETWEEN 0 AND 200, false) FROM valid_readings
  UNION ALL SELECT 'rpm', rpm IS NULL, coalesce(rpm NOT BETWEEN 0 AND 8000, false) FROM valid_readings
  UNION ALL SELECT 'gear', gear IS NULL, coalesce(gear NOT BETWEEN 1 AND 7, false) FROM valid_readings
), names(field) AS (VALUES ('event_time'), ('car_id'), ('speed'), ('rpm'), ('gear'))
SELECT n.field, (SELECT count(*) FROM valid_readings) AS valid_messages,
       count(f.field) FILTER (WHERE f.is_null) AS null_values,
       count(f.field) FILTER (WHERE f.out_of_range) AS out_of_range,
       CASE WHEN (SELECT count(*) FROM valid_readings) = 0 THEN 0.0
            ELSE (count(f.field) FILTER (WHERE f.is_null)) / (SELECT count(*) FROM valid_readings) END AS null_share
FROM names n LEFT JOIN f ON f.field = n.field
GROUP BY n.field
