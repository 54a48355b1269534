WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL)
SELECT userid,
  count(*) FILTER (WHERE page = 'About') AS cnt_About,
  count(*) FILTER (WHERE page = 'Add Friend') AS cnt_AddFriend,
  count(*) FILTER (WHERE page = 'Add to Playlist') AS cnt_AddtoPlaylist,
  count(*) FILTER (WHERE page = 'Downgrade') AS cnt_Downgrade,
  count(*) FILTER (WHERE page = 'Error') AS cnt_Error,
  count(*) FILTER (WHERE page = 'Help') AS cnt_Help,
  count(*) FILTER (WHERE page = 'Home') AS cnt_Home,
  count(*) FILTER (WHERE page = 'Logout') AS cnt_Logout,
  count(*) FILTER (WHERE page = 'NextSong') AS cnt_NextSong,
  count(*) FILTER (WHERE page = 'Roll Advert') AS cnt_RollAdvert,
  count(*) FILTER (WHERE page = 'Save Settings') AS cnt_SaveSettings,
  count(*) FILTER (WHERE page = 'Settings') AS cnt_Settings,
  count(*) FILTER (WHERE page = 'Thumbs Down') AS cnt_ThumbsDown,
  count(*) FILTER (WHERE page = 'Thumbs Up') AS cnt_ThumbsUp,
  count(*) FILTER (WHERE page = 'Upgrade') AS cnt_Upgrade,
  count(*) FILTER (WHERE page = 'Cancellation Confirmation') AS Churn
FROM ev GROUP BY userid
