SELECT min(tick_id) AS tick_id, station_id, ts, temperature, humidity, gas_pin, light, sound
FROM ticks
GROUP BY station_id, ts, temperature, humidity, gas_pin, light, sound
