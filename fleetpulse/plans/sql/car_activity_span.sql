-- Readings, distinct events and time spans per reporting car.
SELECT car_id, count(*) AS readings, count(DISTINCT event_id) AS distinct_events,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM valid_readings WHERE car_id IS NOT NULL GROUP BY car_id
