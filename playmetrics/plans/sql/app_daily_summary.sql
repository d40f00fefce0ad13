SELECT r.app_id, r.date, r.events, CAST(COALESCE(u.new_users, 0) AS BIGINT) AS new_users,
  CAST(COALESCE(u.active_users, 0) AS BIGINT) AS active_users,
  CAST(CASE WHEN u.active_users > 0 THEN u.new_users / u.active_users END AS DOUBLE) AS new_share
FROM (SELECT appId AS app_id, CAST(year * 10000 + month * 100 + day AS INTEGER) AS date, CAST(count(*) AS BIGINT) AS events FROM game_events GROUP BY ALL) r
LEFT JOIN (SELECT app_id, date, count(DISTINCT CASE WHEN action_type = 'install' THEN struct_pack(u := udid) END) AS new_users,
             count(DISTINCT struct_pack(u := udid)) AS active_users
           FROM ev WHERE action_type IN ('install', 'active') GROUP BY ALL) u
ON r.app_id IS NOT DISTINCT FROM u.app_id AND r.date = u.date
