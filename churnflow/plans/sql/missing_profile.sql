SELECT column_name, missing FROM (
  SELECT 0 AS pos, 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS missing FROM listen_log
  UNION ALL
  SELECT 1 AS pos, 'userid' AS column_name, count(*) FILTER (WHERE userid IS NULL OR userid = '') AS missing FROM listen_log
  UNION ALL
  SELECT 2 AS pos, 'sessionid' AS column_name, count(*) FILTER (WHERE sessionid IS NULL) AS missing FROM listen_log
  UNION ALL
  SELECT 3 AS pos, 'page' AS column_name, count(*) FILTER (WHERE page IS NULL OR page = '') AS missing FROM listen_log
  UNION ALL
  SELECT 4 AS pos, 'iteminsession' AS column_name, count(*) FILTER (WHERE iteminsession IS NULL) AS missing FROM listen_log
  UNION ALL
  SELECT 5 AS pos, 'auth' AS column_name, count(*) FILTER (WHERE auth IS NULL OR auth = '') AS missing FROM listen_log
  UNION ALL
  SELECT 6 AS pos, 'method' AS column_name, count(*) FILTER (WHERE method IS NULL OR method = '') AS missing FROM listen_log
  UNION ALL
  SELECT 7 AS pos, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL OR status = '') AS missing FROM listen_log
  UNION ALL
  SELECT 8 AS pos, 'level' AS column_name, count(*) FILTER (WHERE level IS NULL OR level = '') AS missing FROM listen_log
  UNION ALL
  SELECT 9 AS pos, 'location' AS column_name, count(*) FILTER (WHERE location IS NULL OR location = '') AS missing FROM listen_log
  UNION ALL
  SELECT 10 AS pos, 'useragent' AS column_name, count(*) FILTER (WHERE useragent IS NULL OR useragent = '') AS missing FROM listen_log
  UNION ALL
  SELECT 11 AS pos, 'lastname' AS column_name, count(*) FILTER (WHERE lastname IS NULL OR lastname = '') AS missing FROM listen_log
  UNION ALL
  SELECT 12 AS pos, 'firstname' AS column_name, count(*) FILTER (WHERE firstname IS NULL OR firstname = '') AS missing FROM listen_log
  UNION ALL
  SELECT 13 AS pos, 'registration' AS column_name, count(*) FILTER (WHERE registration IS NULL) AS missing FROM listen_log
  UNION ALL
  SELECT 14 AS pos, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL OR gender = '') AS missing FROM listen_log
  UNION ALL
  SELECT 15 AS pos, 'artist' AS column_name, count(*) FILTER (WHERE artist IS NULL OR artist = '') AS missing FROM listen_log
  UNION ALL
  SELECT 16 AS pos, 'song' AS column_name, count(*) FILTER (WHERE song IS NULL OR song = '') AS missing FROM listen_log
  UNION ALL
  SELECT 17 AS pos, 'length' AS column_name, count(*) FILTER (WHERE length IS NULL) AS missing FROM listen_log
  UNION ALL
  SELECT 18 AS pos, 'part_date' AS column_name, count(*) FILTER (WHERE part_date IS NULL OR part_date = '') AS missing FROM listen_log
) ORDER BY pos
