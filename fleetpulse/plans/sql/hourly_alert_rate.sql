-- Readings and alerts per UTC hour.
SELECT make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS readings,
       count(*) FILTER (WHERE speed > 120 OR gear <> expected_gear OR rpm > 6000) AS alerts,
       (count(*) FILTER (WHERE speed > 120 OR gear <> expected_gear OR rpm > 6000)) / count(*) AS alert_share
FROM enriched WHERE event_time IS NOT NULL GROUP BY 1
