WITH d AS (
  SELECT station_id, ts, temperature, humidity FROM ticks
  WHERE temperature IS NOT NULL AND humidity IS NOT NULL
  GROUP BY station_id, ts, temperature, humidity, gas_pin, light, sound)
SELECT station_id, count(*) AS n,
       CASE WHEN count(*) < 2 OR var_pop(temperature) = 0 OR var_pop(humidity) = 0 THEN NULL
            ELSE corr(temperature, humidity) END AS corr
FROM d GROUP BY station_id
