SELECT station_id, CAST(ts - INTERVAL 5 HOUR AS DATE) AS day,
       count(*) AS ticks,
       count(*) FILTER (WHERE temperature IS NULL OR humidity IS NULL) AS failed,
       count(*) FILTER (WHERE (temperature IS NULL) <> (humidity IS NULL)) AS half_failed,
       count(*) FILTER (WHERE temperature IS NULL OR humidity IS NULL) / count(*) AS failure_rate
FROM ticks
GROUP BY ALL
