WITH d AS (SELECT DISTINCT station_id, ts FROM ticks),
p AS (SELECT station_id, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS a, ts AS b FROM d)
SELECT station_id, a AS gap_start, b AS gap_end, epoch_us(b - a) / 1e6 AS gap_s
FROM p WHERE a IS NOT NULL AND epoch_us(b - a) > 300 * 1000000
