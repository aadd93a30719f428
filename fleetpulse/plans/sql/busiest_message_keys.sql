-- The twenty busiest message keys.
SELECT CAST(row_number() OVER (ORDER BY messages DESC, msg_key ASC NULLS LAST) AS INTEGER) AS rank,
       msg_key, messages, messages / (SELECT count(*) FROM sensor_messages) AS share
FROM (SELECT decode(msg_key) AS msg_key, count(*) AS messages FROM sensor_messages GROUP BY 1)
ORDER BY messages DESC, msg_key ASC NULLS LAST
LIMIT 20
