SELECT message_id, topic AS destination, payload FROM sensor_messages
WHERE topic IN ('temperature', 'humidity', 'pressure', 'light', 'sound')
