-- Valid readings with the fleet snapshot in force when they were taken.
WITH fleets AS (
  SELECT 'cars' AS fleet_snapshot, car_id, driver_id, model_id, color_id FROM cars
  UNION ALL
  SELECT 'cars_refreshed', car_id, driver_id, model_id, color_id FROM cars_refreshed
)
SELECT r.event_id, r.event_time, r.car_id, r.speed, r.rpm, r.gear, f.driver_id,
       m.car_brand AS brand_name, m.car_model AS model_name, k.color_name,
       CAST(sign(r.speed) * ((2 * abs(r.speed) + 30) // 60) AS INTEGER) AS expected_gear, f.fleet_snapshot
FROM valid_readings r
JOIN fleets f ON f.car_id = r.car_id
  AND (f.fleet_snapshot = 'cars') = (coalesce(r.event_time, CAST(r.broker_time AS TIMESTAMPTZ)) < TIMESTAMPTZ '2026-03-04 00:00:00+00')
JOIN car_models m ON m.model_id = f.model_id
JOIN car_colors k ON k.color_id = f.color_id
