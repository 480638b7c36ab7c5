WITH p AS (
  SELECT station_id, tick_id, ts, (temperature IS NOT NULL AND humidity IS NOT NULL) AS valid,
         lag(ts) OVER (PARTITION BY station_id ORDER BY ts, tick_id) AS prev
  FROM ticks),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts - prev) > 1800 * 1000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY station_id ORDER BY ts, tick_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM p)
SELECT station_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS ticks,
       count(*) FILTER (WHERE valid) AS valid_ticks
FROM s GROUP BY station_id, sid
