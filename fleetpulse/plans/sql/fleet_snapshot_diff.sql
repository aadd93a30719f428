-- Cars that differ between the two fleet snapshots.
SELECT coalesce(o.car_id, n.car_id) AS car_id,
       CASE WHEN o.car_id IS NULL THEN 'added' WHEN n.car_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.driver_id AS old_driver_id, n.driver_id AS new_driver_id,
       o.model_id AS old_model_id, n.model_id AS new_model_id,
       o.color_id AS old_color_id, n.color_id AS new_color_id
FROM (SELECT DISTINCT car_id, driver_id, model_id, color_id FROM cars) o
FULL JOIN (SELECT DISTINCT car_id, driver_id, model_id, color_id FROM cars_refreshed) n ON o.car_id = n.car_id
WHERE o.car_id IS NULL OR n.car_id IS NULL
   OR (o.driver_id, o.model_id, o.color_id) IS DISTINCT FROM (n.driver_id, n.model_id, n.color_id)
