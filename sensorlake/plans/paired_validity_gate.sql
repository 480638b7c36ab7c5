SELECT tick_id, station_id, ts,
       CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL THEN temperature END AS temperature,
       CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL THEN humidity END AS humidity,
       gas_pin, light, sound,
       (temperature IS NOT NULL AND humidity IS NOT NULL) AS valid
FROM ticks
