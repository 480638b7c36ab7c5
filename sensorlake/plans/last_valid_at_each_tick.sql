WITH s AS (
  SELECT tick_id, station_id,
         last_value(CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL THEN tick_id END IGNORE NULLS)
           OVER (PARTITION BY station_id ORDER BY ts, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS source_tick_id
  FROM ticks)
SELECT s.tick_id, s.station_id, s.source_tick_id, v.temperature, v.humidity,
       CASE WHEN v.gas_pin = 0 THEN 1 WHEN v.gas_pin IS NOT NULL THEN 0 END AS gas_status, v.light, v.sound
FROM s LEFT JOIN ticks v ON v.tick_id = s.source_tick_id
