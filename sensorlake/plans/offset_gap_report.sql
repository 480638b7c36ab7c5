WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM sensor_messages),
p AS (SELECT topic, kafka_partition, kafka_offset AS b,
             lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS a FROM d)
SELECT topic, kafka_partition, a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing
FROM p WHERE a IS NOT NULL AND b > a + 1
