SELECT ts, part_date, strftime(epoch_ms(ts), '%Y%m%d') AS day_key
FROM (SELECT DISTINCT ts, part_date FROM listen_log)
