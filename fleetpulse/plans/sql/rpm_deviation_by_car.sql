-- Mean rpm of each car and of its model's regression lines at the same speeds.
WITH used AS (
  SELECT * FROM enriched WHERE speed BETWEEN 0 AND 200 AND rpm BETWEEN 0 AND 8000 AND gear BETWEEN 1 AND 7
),
fits AS (
  SELECT brand_name, model_name, gear, avg(rpm) AS mean_rpm, avg(speed) AS mean_speed,
         CASE WHEN min(speed) = max(speed) THEN 0 ELSE covar_pop(rpm, speed) / var_pop(speed) END AS slope
  FROM used GROUP BY ALL
)
SELECT u.car_id, count(*) AS readings, avg(u.rpm) AS average_rpm,
       avg(f.mean_rpm + f.slope * (u.speed - f.mean_speed)) AS expected_rpm
FROM used u JOIN fits f ON u.brand_name IS NOT DISTINCT FROM f.brand_name
  AND u.model_name IS NOT DISTINCT FROM f.model_name AND u.gear = f.gear
GROUP BY u.car_id
