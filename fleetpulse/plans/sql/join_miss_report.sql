-- Valid readings that enrichment drops, with the failed lookup.
SELECT r.topic_partition, r.msg_offset, r.event_id, r.car_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM cars c WHERE c.car_id = r.car_id) THEN 'unknown_car'
            WHEN NOT EXISTS (SELECT 1 FROM cars c JOIN car_models m ON m.model_id = c.model_id
                             WHERE c.car_id = r.car_id) THEN 'unknown_model'
            ELSE 'unknown_color' END AS reason
FROM valid_readings r
WHERE NOT EXISTS (SELECT 1 FROM cars c JOIN car_models m ON m.model_id = c.model_id
                  JOIN car_colors k ON k.color_id = c.color_id WHERE c.car_id = r.car_id)
