SELECT userid, ts, registration,
  CAST(sign(ts - registration) * (abs(ts - registration) // 86400000) AS INTEGER) AS days
FROM listen_log
