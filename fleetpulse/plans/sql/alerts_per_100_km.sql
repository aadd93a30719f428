-- Alerts of each driver beside distance and driving time.
WITH instants AS (
  SELECT driver_id, car_id, event_time, max(speed) AS speed FROM enriched
  WHERE driver_id IS NOT NULL AND event_time IS NOT NULL AND speed BETWEEN 0 AND 200 GROUP BY ALL
),
steps AS (
  SELECT *, epoch_us(lead(event_time) OVER (PARTITION BY car_id ORDER BY event_time)) - epoch_us(event_time) AS us
  FROM instants
),
driven AS (
  SELECT driver_id, sum(speed * us) / 3.6e9 AS km, sum(us) / 3.6e9 AS hours FROM steps WHERE us < 300000000 GROUP BY driver_id
),
alerting AS (
  SELECT driver_id, count(DISTINCT event_id) AS alerts FROM alerts GROUP BY driver_id
)
SELECT d.driver_id, coalesce(km, 0) AS distance_km, coalesce(hours, 0) AS driving_hours,
       coalesce(alerts, 0) AS alerts, 100 * coalesce(alerts, 0) / nullif(km, 0) AS alerts_per_100_km
FROM (SELECT DISTINCT driver_id FROM enriched WHERE driver_id IS NOT NULL) d
LEFT JOIN driven USING (driver_id) LEFT JOIN alerting USING (driver_id)
