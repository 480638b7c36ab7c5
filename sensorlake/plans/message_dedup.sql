SELECT DISTINCT message_id, topic, kafka_partition, kafka_offset, msg_key, payload, arrival_ts FROM sensor_messages
