WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
u AS (SELECT userid, CAST(CAST('0x' || substr(md5('42:' || userid), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket
      FROM (SELECT DISTINCT userid FROM ev))
SELECT userid, bucket, CASE WHEN bucket >= 80 THEN 'test' ELSE 'train' END AS split FROM u
