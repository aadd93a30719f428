-- Readings, alerts and share per stored brand and model.
SELECT brand_name, model_name, count(*) AS readings,
       count(*) FILTER (WHERE speed > 120 OR gear <> expected_gear OR rpm > 6000) AS alerts,
       (count(*) FILTER (WHERE speed > 120 OR gear <> expected_gear OR rpm > 6000)) / count(*) AS alert_share
FROM enriched GROUP BY brand_name, model_name
