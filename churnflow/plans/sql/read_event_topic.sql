SELECT topic, "partition", "offset", key, value, msg_time FROM topic_records
