-- The ten cars with most speeding readings.
SELECT CAST(row_number() OVER (ORDER BY speeding_readings DESC, car_id) AS INTEGER) AS rank,
       car_id, speeding_readings, maximum_speed
FROM (SELECT car_id, count(*) FILTER (WHERE speed > 120) AS speeding_readings, max(speed) AS maximum_speed
      FROM enriched GROUP BY car_id)
WHERE speeding_readings > 0
ORDER BY speeding_readings DESC, car_id LIMIT 10
