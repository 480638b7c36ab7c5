WITH m AS (
  SELECT DISTINCT message_id, topic, arrival_ts, payload FROM sensor_messages
  WHERE topic IN ('temperature', 'humidity', 'pressure', 'light', 'sound')),
o AS (
  SELECT *,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND NOT regexp_matches(payload, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]') THEN payload END AS obj,
         CASE topic WHEN 'temperature' THEN 'temperature_celsius' WHEN 'humidity' THEN 'humidity_percent'
                    WHEN 'pressure' THEN 'gas_status' WHEN 'light' THEN 'light_intensity'
                    WHEN 'sound' THEN 'sound_level' END AS mkey
  FROM m),
readings AS (
  SELECT message_id, topic, arrival_ts,
         CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(obj, '$.timestamp'),
                                         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(json_extract_string(obj, '$.timestamp'), '%Y-%m-%dT%H:%M:%SZ') END AS event_ts,
         CASE WHEN json_type(obj, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(obj, '$.sensor_id') END AS sensor_id,
         CASE WHEN json_type(obj, '$.location') = 'VARCHAR' THEN json_extract_string(obj, '$.location') END AS location,
         CASE WHEN json_type(obj, '$.device_type') = 'VARCHAR' THEN json_extract_string(obj, '$.device_type') END AS device_type,
         CASE WHEN json_type(obj, '$.' || mkey) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(obj, '$.' || mkey) AS DOUBLE) END AS reading
  FROM o)
SELECT lower(trim(sensor_id)) AS sensor, topic, date_trunc('hour', event_ts) AS hour, count(*) AS n,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS avg_reading
FROM readings WHERE event_ts IS NOT NULL AND sensor_id IS NOT NULL AND reading IS NOT NULL
GROUP BY ALL
