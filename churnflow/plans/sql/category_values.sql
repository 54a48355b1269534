WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL)
SELECT DISTINCT 'page' AS column_name, CAST(page AS VARCHAR) AS value FROM ev
UNION
SELECT DISTINCT 'auth' AS column_name, CAST(auth AS VARCHAR) AS value FROM ev
UNION
SELECT DISTINCT 'method' AS column_name, CAST(method AS VARCHAR) AS value FROM ev
UNION
SELECT DISTINCT 'status' AS column_name, CAST(status AS VARCHAR) AS value FROM ev
UNION
SELECT DISTINCT 'level' AS column_name, CAST(level AS VARCHAR) AS value FROM ev
UNION
SELECT DISTINCT 'location' AS column_name, CAST(location AS VARCHAR) AS value FROM ev
UNION
SELECT DISTINCT 'useragent' AS column_name, CAST(useragent AS VARCHAR) AS value FROM ev
UNION
SELECT DISTINCT 'lastname' AS column_name, CAST(lastname AS VARCHAR) AS value FROM ev
UNION
SELECT DISTINCT 'firstname' AS column_name, CAST(firstname AS VARCHAR) AS value FROM ev
UNION
SELECT DISTINCT 'gender' AS column_name, CAST(gender AS VARCHAR) AS value FROM ev
UNION
SELECT DISTINCT 'artist' AS column_name, CAST(artist AS VARCHAR) AS value FROM ev
UNION
SELECT DISTINCT 'song' AS column_name, CAST(song AS VARCHAR) AS value FROM ev
