-- Readings per arrival-delay band.
WITH d AS (
  SELECT epoch_us(broker_time) - epoch_us(event_time) AS us FROM valid_readings WHERE event_time IS NOT NULL
), bands(band, lo, hi) AS (VALUES
  ('negative', NULL, 0), ('under_1s', 0, 1), ('1s_to_1min', 1, 60), ('1min_to_15min', 60, 900),
  ('15min_to_1h', 900, 3600), ('1h_to_1d', 3600, 86400), ('1d_or_more', 86400, NULL))
SELECT b.band, count(d.us) AS messages,
       CASE WHEN (SELECT count(*) FROM d) = 0 THEN 0.0 ELSE count(d.us) / (SELECT count(*) FROM d) END AS share,
       max(d.us) / 1e6 AS max_delay_seconds
FROM bands b LEFT JOIN d
  ON (b.lo IS NULL OR d.us >= CAST(b.lo AS BIGINT) * 1000000) AND (b.hi IS NULL OR d.us < CAST(b.hi AS BIGINT) * 1000000)
GROUP BY b.band
