SELECT * FROM listen_log
