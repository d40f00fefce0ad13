, wk_ins AS (SELECT DISTINCT udid, app_id, CAST(date_trunc('week', make_date(date // 10000, (date // 100) % 100, date % 100)) AS DATE) AS w FROM ins WHERE udid IS NOT NULL AND app_id IS NOT NULL),
wk_act AS (SELECT DISTINCT udid, app_id, CAST(date_trunc('week', make_date(date // 10000, (date // 100) % 100, date % 100)) AS DATE) AS w FROM act WHERE udid IS NOT NULL AND app_id IS NOT NULL),
lastday AS (SELECT max(make_date(year, month, day)) AS d FROM game_events),
sizes AS (SELECT app_id, w, count(*) AS cohort_users FROM wk_ins GROUP BY ALL)
SELECT c.app_id, CAST(strftime(c.w, '%Y%m%d') AS INTEGER) AS cohort_week, CAST(k.k AS INTEGER) AS week_offset,
  CAST(max(s.cohort_users) AS BIGINT) AS cohort_users,
  CAST(count(a.udid) AS BIGINT) AS retained_users
FROM wk_ins c CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS k) k
JOIN sizes s ON s.app_id = c.app_id AND s.w = c.w
LEFT JOIN wk_act a ON a.udid = c.udid AND a.app_id = c.app_id AND a.w = c.w + 7 * k.k
WHERE c.w + 7 * k.k <= (SELECT d FROM lastday)
GROUP BY c.app_id, c.w, k.k
