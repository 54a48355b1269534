WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
top AS (
  SELECT * FROM ev
  ORDER BY userid NULLS FIRST, ts NULLS FIRST, sessionid NULLS FIRST, iteminsession NULLS FIRST,
    page NULLS FIRST, auth NULLS FIRST, method NULLS FIRST, status NULLS FIRST, level NULLS FIRST,
    location NULLS FIRST, useragent NULLS FIRST, lastname NULLS FIRST, firstname NULLS FIRST,
    registration NULLS FIRST, gender NULLS FIRST, artist NULLS FIRST, song NULLS FIRST, length NULLS FIRST
  LIMIT 20)
SELECT CAST(row_number() OVER (
    ORDER BY userid NULLS FIRST, ts NULLS FIRST, sessionid NULLS FIRST, iteminsession NULLS FIRST,
    page NULLS FIRST, auth NULLS FIRST, method NULLS FIRST, status NULLS FIRST, level NULLS FIRST,
    location NULLS FIRST, useragent NULLS FIRST, lastname NULLS FIRST, firstname NULLS FIRST,
    registration NULLS FIRST, gender NULLS FIRST, artist NULLS FIRST, song NULLS FIRST, length NULLS FIRST)
  AS INTEGER) AS rn, *
FROM top
