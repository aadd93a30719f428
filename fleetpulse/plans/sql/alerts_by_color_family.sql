-- Readings, alerts and share per color family.
SELECT CASE WHEN lower(trim(color_name, ' ')) = 'black' THEN 'black'
            WHEN lower(trim(color_name, ' ')) = 'white' THEN 'white'
            WHEN lower(trim(color_name, ' ')) IN ('gray', 'grey', 'silver') THEN 'silver'
            ELSE 'other' END AS color_family,
       count(*) AS readings,
       count(*) FILTER (WHERE speed > 120 OR gear <> expected_gear OR rpm > 6000) AS alerts,
       (count(*) FILTER (WHERE speed > 120 OR gear <> expected_gear OR rpm > 6000)) / count(*) AS alert_share
FROM enriched GROUP BY 1
