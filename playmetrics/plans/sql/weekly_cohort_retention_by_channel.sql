, dated AS (SELECT *, make_date(date // 10000, (date // 100) % 100, date % 100) AS d FROM ins
            WHERE udid IS NOT NULL AND app_id IS NOT NULL),
cohort AS (SELECT udid, app_id, CAST(date_trunc('week', d) AS DATE) AS week, first(channel ORDER BY d) AS channel
           FROM dated GROUP BY ALL),
offsets AS (SELECT CAST(unnest([1, 2, 3, 4]) AS INTEGER) AS week_offset),
active AS (SELECT udid, app_id, make_date(date // 10000, (date // 100) % 100, date % 100) AS week FROM act_week)
SELECT c.app_id, c.channel, CAST(strftime(c.week, '%Y%m%d') AS INTEGER) AS cohort_week, o.week_offset,
  count(*) AS cohort_users, count(a.udid) AS retained_users
FROM cohort c CROSS JOIN offsets o
LEFT JOIN active a ON a.udid = c.udid AND a.app_id = c.app_id AND a.week = c.week + 7 * o.week_offset
WHERE c.week + 7 * o.week_offset <= (SELECT max(make_date(year, month, day)) FROM game_events)
GROUP BY ALL
