SELECT location,
  CASE WHEN strpos(location, ',') > 0 THEN trim(split_part(location, ',', 2), ' ') END AS region
FROM (SELECT DISTINCT location FROM listen_log)
