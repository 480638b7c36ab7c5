WITH l AS (SELECT station_id, ts - INTERVAL 5 HOUR AS lt FROM ticks)
SELECT station_id, CAST(lt AS DATE) AS day,
       CAST(count(DISTINCT hour(lt)) AS INTEGER) AS active_hours,
       count(DISTINCT date_trunc('second', lt)) AS active_seconds,
       count(DISTINCT hour(lt)) / 24.0 AS uptime
FROM l GROUP BY ALL
