, weeks AS (SELECT DISTINCT date_trunc('week', make_date(year, month, day)) AS week FROM game_events),
ins_week AS (SELECT DISTINCT udid, app_id,
    date_trunc('week', make_date(date // 10000, (date // 100) % 100, date % 100)) AS week FROM ins),
aw AS (SELECT udid, app_id, make_date(date // 10000, (date // 100) % 100, date % 100) AS week FROM act_week),
compared AS (
  SELECT coalesce(n.week, p.week + 7) AS week, n.week IS NOT NULL AS now, p.week IS NOT NULL AS before,
    CASE WHEN n.week IS NULL THEN p.app_id ELSE n.app_id END AS app_id,
    EXISTS (SELECT 1 FROM ins_week i WHERE i.week = n.week AND i.udid IS NOT DISTINCT FROM n.udid
            AND i.app_id IS NOT DISTINCT FROM n.app_id) AS installed
  FROM aw n FULL JOIN aw p ON n.week = p.week + 7 AND coalesce('u' || n.udid, '') = coalesce('u' || p.udid, '')
    AND coalesce('a' || n.app_id, '') = coalesce('a' || p.app_id, ''))
SELECT app_id, CAST(strftime(week, '%Y%m%d') AS INTEGER) AS date,
  count(*) FILTER (WHERE now) AS active_users,
  count(*) FILTER (WHERE now AND NOT before AND installed) AS new_users,
  count(*) FILTER (WHERE now AND before) AS retained_users,
  count(*) FILTER (WHERE now AND NOT before AND NOT installed) AS returned_users,
  count(*) FILTER (WHERE NOT now) AS lost_users
FROM compared WHERE week IN (SELECT week FROM weeks) GROUP BY ALL
