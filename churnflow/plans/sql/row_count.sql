SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL) AS clean_rows
FROM listen_log
