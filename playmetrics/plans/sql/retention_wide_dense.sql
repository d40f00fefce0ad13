, lastday AS (SELECT max(CAST(year * 10000 + month * 100 + day AS INTEGER)) AS d FROM game_events),
dense AS (
  SELECT n.channel, n.app_id, n.date, n.device_type, n.country, n.version, n.group_id, n.num AS dnu,
    h.horizon,
    CASE WHEN CAST(strftime(make_date(n.date // 10000, (n.date // 100) % 100, n.date % 100) + h.horizon, '%Y%m%d') AS INTEGER) <= (SELECT d FROM lastday)
         THEN COALESCE(a.retained_num, 0) END AS cell
  FROM dnu n CROSS JOIN (SELECT CAST(unnest([1, 2, 3, 4, 5, 6, 7, 14, 30]) AS INTEGER) AS horizon) h
  LEFT JOIN attached a ON a.channel IS NOT DISTINCT FROM n.channel AND a.app_id IS NOT DISTINCT FROM n.app_id
    AND a.date = n.date AND a.device_type IS NOT DISTINCT FROM n.device_type
    AND a.country IS NOT DISTINCT FROM n.country AND a.version IS NOT DISTINCT FROM n.version
    AND a.group_id IS NOT DISTINCT FROM n.group_id AND a.horizon = h.horizon
  WHERE n.date <= (SELECT d FROM lastday)
)
SELECT channel, app_id, date, device_type, country, version, group_id, max(dnu) AS dnu,
  CAST(max(CASE WHEN horizon = 1 THEN cell END) AS BIGINT) AS retained_num_1,
  CAST(max(CASE WHEN horizon = 2 THEN cell END) AS BIGINT) AS retained_num_2,
  CAST(max(CASE WHEN horizon = 3 THEN cell END) AS BIGINT) AS retained_num_3,
  CAST(max(CASE WHEN horizon = 4 THEN cell END) AS BIGINT) AS retained_num_4,
  CAST(max(CASE WHEN horizon = 5 THEN cell END) AS BIGINT) AS retained_num_5,
  CAST(max(CASE WHEN horizon = 6 THEN cell END) AS BIGINT) AS retained_num_6,
  CAST(max(CASE WHEN horizon = 7 THEN cell END) AS BIGINT) AS retained_num_7,
  CAST(max(CASE WHEN horizon = 14 THEN cell END) AS BIGINT) AS retained_num_14,
  CAST(max(CASE WHEN horizon = 30 THEN cell END) AS BIGINT) AS retained_num_30
FROM dense GROUP BY ALL
