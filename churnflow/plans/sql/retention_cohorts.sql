WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
reg AS (SELECT userid, max(registration) AS r FROM ev GROUP BY userid HAVING max(registration) IS NOT NULL),
w AS (SELECT DISTINCT ev.userid, CAST(date_trunc('week', CAST(epoch_ms(reg.r) AS DATE)) AS DATE) AS cohort_week,
        CAST(date_trunc('week', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS week
      FROM ev JOIN reg USING (userid) WHERE ts IS NOT NULL),
sizes AS (SELECT cohort_week, count(DISTINCT userid) AS cohort_users FROM w GROUP BY 1)
SELECT w.cohort_week, CAST((week - w.cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_users, count(*) AS users,
  count(*) / cohort_users AS retention
FROM w JOIN sizes USING (cohort_week) GROUP BY w.cohort_week, weeks_since, cohort_users
