-- Cars with readings over a minute late at the broker.
SELECT car_id, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(broker_time) - epoch_us(event_time) > 60000000) AS late_readings,
       max(epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS max_delay_seconds,
       (count(*) FILTER (WHERE epoch_us(broker_time) - epoch_us(event_time) > 60000000)) / count(*) AS late_share
FROM valid_readings WHERE car_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY car_id
HAVING count(*) FILTER (WHERE epoch_us(broker_time) - epoch_us(event_time) > 60000000) > 0
