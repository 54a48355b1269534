SELECT part_date, count(*) AS rows,
  count(*) FILTER (WHERE part_date IS DISTINCT FROM strftime(epoch_ms(ts), '%Y%m%d')) AS misfiled
FROM listen_log GROUP BY part_date
