-- The newest enriched reading of each car.
SELECT event_id, event_time, car_id, speed, rpm, gear, driver_id, brand_name, model_name, color_name, expected_gear,
       coalesce(speed > 120 OR gear <> expected_gear OR rpm > 6000, false) AS is_alert
FROM enriched WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY car_id ORDER BY event_time DESC, broker_time DESC, topic_partition DESC, msg_offset DESC
) = 1
