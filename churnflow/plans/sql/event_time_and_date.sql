SELECT ts, make_timestamp((ts // 1000) * 1000000) AS event_ts, CAST(epoch_ms(ts) AS DATE) AS date
FROM (SELECT DISTINCT ts FROM listen_log WHERE ts IS NOT NULL)
