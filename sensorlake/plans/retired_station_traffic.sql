WITH m AS (SELECT DISTINCT message_id, msg_key, arrival_ts FROM sensor_messages)
SELECT s.station_id, s.retired_at, count(*) AS messages, min(m.arrival_ts) AS first_after,
       max(m.arrival_ts) AS last_after
FROM m JOIN stations s ON s.station_code = m.msg_key
WHERE s.retired_at IS NOT NULL AND m.arrival_ts > s.retired_at
GROUP BY s.station_id, s.retired_at
