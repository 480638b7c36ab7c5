SELECT message_id, strftime(arrival_ts, '%Y-%m-%dT%H:%M:%S.%f') || ' | ' || topic || ' | ' || payload AS line
FROM sensor_messages
