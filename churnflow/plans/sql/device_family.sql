SELECT useragent,
  nullif(regexp_extract(useragent, '^[^(]*\([\s;]*([^\s;(]+)', 1), '') AS device
FROM (SELECT DISTINCT useragent FROM listen_log)
