SELECT station_id, s.tick_id, s.ts, s.temperature, s.humidity, s.gas_status, s.light, s.sound
FROM (
  SELECT station_id,
         arg_max({'tick_id': tick_id, 'ts': ts, 'temperature': temperature, 'humidity': humidity,
                  'gas_status': CASE WHEN gas_pin = 0 THEN 1 WHEN gas_pin IS NOT NULL THEN 0 END,
                  'light': light, 'sound': sound}, (ts, tick_id)) AS s
  FROM ticks WHERE temperature IS NOT NULL AND humidity IS NOT NULL
  GROUP BY station_id)
