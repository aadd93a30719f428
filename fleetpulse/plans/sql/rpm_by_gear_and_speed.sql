-- Average and top rpm per gear and 10 km/h band.
SELECT gear, CAST(floor(speed / 10.0) * 10 AS INTEGER) AS speed_band, count(*) AS readings,
       avg(rpm) AS avg_rpm, max(rpm) AS maximum_rpm
FROM enriched WHERE gear IS NOT NULL AND speed IS NOT NULL AND rpm IS NOT NULL
GROUP BY 1, 2
