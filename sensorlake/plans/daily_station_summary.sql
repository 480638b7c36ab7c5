WITH d AS (
  SELECT min(tick_id) AS tick_id, station_id, ts, temperature, humidity, gas_pin, light, sound
  FROM ticks GROUP BY station_id, ts, temperature, humidity, gas_pin, light, sound),
g AS (
  SELECT station_id, CAST(ts - INTERVAL 5 HOUR AS DATE) AS day,
         (temperature IS NOT NULL AND humidity IS NOT NULL) AS valid,
         CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL THEN temperature END AS t,
         CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL THEN humidity END AS h,
         gas_pin, light, sound
  FROM d)
SELECT station_id, day, count(*) AS ticks, count(*) FILTER (WHERE valid) AS valid_ticks,
       avg(t) AS avg_temperature, avg(h) AS avg_humidity, avg(light) AS avg_light, avg(sound) AS avg_sound,
       count(*) FILTER (WHERE gas_pin = 0) AS gas_ticks
FROM g GROUP BY station_id, day
