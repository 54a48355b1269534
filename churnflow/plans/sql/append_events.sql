SELECT * EXCLUDE (part_date), strftime(epoch_ms(ts), '%Y%m%d') AS part_date FROM listen_log
