WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL)
SELECT 'ts' AS column_name, count(ts) AS n, avg(CAST(ts AS DOUBLE)) AS mean, stddev_samp(CAST(ts AS DOUBLE)) AS stddev, CAST(min(ts) AS DOUBLE) AS min, CAST(max(ts) AS DOUBLE) AS max FROM ev
UNION ALL
SELECT 'iteminsession' AS column_name, count(iteminsession) AS n, avg(CAST(iteminsession AS DOUBLE)) AS mean, stddev_samp(CAST(iteminsession AS DOUBLE)) AS stddev, CAST(min(iteminsession) AS DOUBLE) AS min, CAST(max(iteminsession) AS DOUBLE) AS max FROM ev
UNION ALL
SELECT 'registration' AS column_name, count(registration) AS n, avg(CAST(registration AS DOUBLE)) AS mean, stddev_samp(CAST(registration AS DOUBLE)) AS stddev, CAST(min(registration) AS DOUBLE) AS min, CAST(max(registration) AS DOUBLE) AS max FROM ev
UNION ALL
SELECT 'length' AS column_name, count(length) AS n, avg(CAST(length AS DOUBLE)) AS mean, stddev_samp(CAST(length AS DOUBLE)) AS stddev, CAST(min(length) AS DOUBLE) AS min, CAST(max(length) AS DOUBLE) AS max FROM ev
