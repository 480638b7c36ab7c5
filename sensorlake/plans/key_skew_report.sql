WITH c AS (SELECT msg_key, count(*) AS records FROM sensor_messages GROUP BY msg_key),
r AS (SELECT CAST(row_number() OVER (ORDER BY records DESC, msg_key ASC NULLS FIRST) AS INTEGER) AS rank,
             msg_key, records, records / (SELECT count(*) FROM sensor_messages) AS share FROM c)
SELECT * FROM r WHERE rank <= 20
