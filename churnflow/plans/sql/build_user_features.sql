WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
s AS (SELECT userid, CAST(epoch_ms(ts) AS DATE) AS day, sessionid, (max(ts) - min(ts)) / 1000.0 AS dur
      FROM ev GROUP BY 1, 2, 3),
sd AS (SELECT userid, day, avg(dur) AS dur, count(*) AS n_sessions FROM s GROUP BY 1, 2),
d AS (SELECT userid, CAST(epoch_ms(ts) AS DATE) AS day, coalesce(max(iteminsession), 0) AS max_item,
  count(*) FILTER (WHERE page = 'About') AS n_About,
  count(*) FILTER (WHERE page = 'Add Friend') AS n_AddFriend,
  count(*) FILTER (WHERE page = 'Add to Playlist') AS n_AddtoPlaylist,
  count(*) FILTER (WHERE page = 'Downgrade') AS n_Downgrade,
  count(*) FILTER (WHERE page = 'Error') AS n_Error,
  count(*) FILTER (WHERE page = 'Help') AS n_Help,
  count(*) FILTER (WHERE page = 'Home') AS n_Home,
  count(*) FILTER (WHERE page = 'Logout') AS n_Logout,
  count(*) FILTER (WHERE page = 'NextSong') AS n_NextSong,
  count(*) FILTER (WHERE page = 'Roll Advert') AS n_RollAdvert,
  count(*) FILTER (WHERE page = 'Save Settings') AS n_SaveSettings,
  count(*) FILTER (WHERE page = 'Settings') AS n_Settings,
  count(*) FILTER (WHERE page = 'Thumbs Down') AS n_ThumbsDown,
  count(*) FILTER (WHERE page = 'Thumbs Up') AS n_ThumbsUp,
  count(*) FILTER (WHERE page = 'Upgrade') AS n_Upgrade
  FROM ev GROUP BY 1, 2),
ranked AS (SELECT userid, level, row_number() OVER (PARTITION BY userid
    ORDER BY ts DESC NULLS LAST, iteminsession DESC NULLS LAST, level DESC NULLS LAST) AS r FROM ev),
u AS (SELECT userid, max(gender) AS gender, max(ts) - max(registration) AS reg_ms,
    CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS DOUBLE) AS label,
    coalesce(avg(length), 0.0) AS avg_length FROM ev GROUP BY userid),
dm AS (SELECT d.userid, avg(max_item) AS avg_daily_session, avg(n_sessions) AS avg_daily_sess_cnt,
    avg(dur) AS avg_daily_sess_dur,
    coalesce(avg(nullif(n_About, 0)), 0.0) AS avg_daily_About,
    coalesce(avg(nullif(n_AddFriend, 0)), 0.0) AS avg_daily_AddFriend,
    coalesce(avg(nullif(n_AddtoPlaylist, 0)), 0.0) AS avg_daily_AddtoPlaylist,
    coalesce(avg(nullif(n_Downgrade, 0)), 0.0) AS avg_daily_Downgrade,
    coalesce(avg(nullif(n_Error, 0)), 0.0) AS avg_daily_Error,
    coalesce(avg(nullif(n_Help, 0)), 0.0) AS avg_daily_Help,
    coalesce(avg(nullif(n_Home, 0)), 0.0) AS avg_daily_Home,
    coalesce(avg(nullif(n_Logout, 0)), 0.0) AS avg_daily_Logout,
    coalesce(avg(nullif(n_NextSong, 0)), 0.0) AS avg_daily_NextSong,
    coalesce(avg(nullif(n_RollAdvert, 0)), 0.0) AS avg_daily_RollAdvert,
    coalesce(avg(nullif(n_SaveSettings, 0)), 0.0) AS avg_daily_SaveSettings,
    coalesce(avg(nullif(n_Settings, 0)), 0.0) AS avg_daily_Settings,
    coalesce(avg(nullif(n_ThumbsDown, 0)), 0.0) AS avg_daily_ThumbsDown,
    coalesce(avg(nullif(n_ThumbsUp, 0)), 0.0) AS avg_daily_ThumbsUp,
    coalesce(avg(nullif(n_Upgrade, 0)), 0.0) AS avg_daily_Upgrade
  FROM d JOIN sd ON d.userid = sd.userid AND d.day IS NOT DISTINCT FROM sd.day GROUP BY d.userid)
SELECT u.userid, u.gender, ranked.level AS last_level,
  CAST(sign(reg_ms) * (abs(reg_ms) // 86400000) AS INTEGER) AS registered_days, label, avg_length,
  avg_daily_session, avg_daily_sess_cnt, avg_daily_sess_dur,
  avg_daily_About,
  avg_daily_AddFriend,
  avg_daily_AddtoPlaylist,
  avg_daily_Downgrade,
  avg_daily_Error,
  avg_daily_Help,
  avg_daily_Home,
  avg_daily_Logout,
  avg_daily_NextSong,
  avg_daily_RollAdvert,
  avg_daily_SaveSettings,
  avg_daily_Settings,
  avg_daily_ThumbsDown,
  avg_daily_ThumbsUp,
  avg_daily_Upgrade
FROM u JOIN dm USING (userid) JOIN ranked ON ranked.userid = u.userid AND ranked.r = 1
