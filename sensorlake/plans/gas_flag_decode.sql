SELECT tick_id, CASE WHEN gas_pin = 0 THEN 1 WHEN gas_pin IS NOT NULL THEN 0 END AS gas_status
FROM ticks
