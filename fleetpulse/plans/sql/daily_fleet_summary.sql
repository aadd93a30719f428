-- Per UTC day: readings, reporting cars, enriched rows, alerts, alerting cars.
WITH v AS (
  SELECT CAST(make_timestamp(epoch_us(event_time) // 86400000000 * 86400000000) AS DATE) AS d, car_id
  FROM valid_readings WHERE event_time IS NOT NULL
), e AS (
  SELECT CAST(make_timestamp(epoch_us(event_time) // 86400000000 * 86400000000) AS DATE) AS d, car_id,
         coalesce(speed > 120 OR gear <> expected_gear OR rpm > 6000, false) AS is_alert
  FROM enriched WHERE event_time IS NOT NULL
)
SELECT v.d AS event_date, v.valid_readings, v.cars_reporting,
       coalesce(e.enriched_rows, 0) AS enriched_rows, coalesce(e.alerts, 0) AS alerts,
       coalesce(e.cars_alerting, 0) AS cars_alerting
FROM (SELECT d, count(*) AS valid_readings, count(DISTINCT car_id) AS cars_reporting FROM v GROUP BY d) v
LEFT JOIN (SELECT d, count(*) AS enriched_rows, count(*) FILTER (WHERE is_alert) AS alerts,
                  count(DISTINCT car_id) FILTER (WHERE is_alert) AS cars_alerting FROM e GROUP BY d) e
  ON e.d = v.d
