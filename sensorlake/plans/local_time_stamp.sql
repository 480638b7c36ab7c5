SELECT tick_id, strftime(ts - INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%SZ') AS stamp FROM ticks
