WITH g AS (
  SELECT tick_id, station_id, ts,
         CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL THEN temperature END AS t,
         CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL THEN humidity END AS h,
         CASE WHEN gas_pin = 0 THEN 1.0 WHEN gas_pin IS NOT NULL THEN 0.0 END AS gas, light, sound
  FROM ticks),
f AS (
  SELECT station_id, ts, 'temperature' AS topic, t AS reading FROM g WHERE t IS NOT NULL
  UNION ALL SELECT station_id, ts, 'humidity', h FROM g WHERE h IS NOT NULL
  UNION ALL SELECT station_id, ts, 'pressure', gas FROM g WHERE gas IS NOT NULL
  UNION ALL SELECT station_id, ts, 'light', light FROM g WHERE light IS NOT NULL
  UNION ALL SELECT station_id, ts, 'sound', sound FROM g WHERE sound IS NOT NULL)
SELECT station_id, topic, CAST(hour(ts - INTERVAL 5 HOUR) AS INTEGER) AS hour_of_day, count(*) AS n,
       avg(reading) AS avg_reading, stddev_samp(reading) AS stddev_reading
FROM f GROUP BY ALL
