-- Normalised events and the install / active detail tables, as DuckDB views.
WITH ev AS (
  SELECT udid, channel, appId AS app_id, "timestamp", deviceType AS device_type,
         actionType AS action_type, version, country,
         COALESCE(CAST(groupId AS BIGINT), 0) AS group_id, userType AS user_type, level,
         '' AS custom_dot_event, sceneId AS scene_id,
         CAST(year * 10000 + month * 100 + day AS INTEGER) AS date
  FROM game_events
),
ins AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY udid, app_id, date ORDER BY
      "timestamp" ASC NULLS LAST, channel ASC NULLS LAST, device_type ASC NULLS LAST,
      country ASC NULLS LAST, version ASC NULLS LAST, group_id ASC NULLS LAST,
      user_type ASC NULLS LAST, level ASC NULLS LAST, scene_id ASC NULLS LAST) AS rn
    FROM ev WHERE action_type = 'install') WHERE rn = 1
),
act AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY udid, app_id, date ORDER BY
      "timestamp" ASC NULLS LAST, channel ASC NULLS LAST, device_type ASC NULLS LAST,
      country ASC NULLS LAST, version ASC NULLS LAST, group_id ASC NULLS LAST,
      user_type ASC NULLS LAST, level ASC NULLS LAST, scene_id ASC NULLS LAST,
      action_type ASC NULLS LAST) AS rn
    FROM ev WHERE action_type IN ('install', 'active')) WHERE rn = 1
),
act_week AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (date), CAST(strftime(date_trunc('week', make_date(date // 10000, (date // 100) % 100, date % 100)), '%Y%m%d') AS INTEGER) AS date,
      row_number() OVER (PARTITION BY udid, app_id, date_trunc('week', make_date(date // 10000, (date // 100) % 100, date % 100)) ORDER BY
      "timestamp" ASC NULLS LAST, channel ASC NULLS LAST, device_type ASC NULLS LAST,
      country ASC NULLS LAST, version ASC NULLS LAST, group_id ASC NULLS LAST,
      user_type ASC NULLS LAST, level ASC NULLS LAST, scene_id ASC NULLS LAST,
      action_type ASC NULLS LAST) AS rn
    FROM act) WHERE rn = 1
),
act_month AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (date), CAST((date // 100) * 100 + 1 AS INTEGER) AS date,
      row_number() OVER (PARTITION BY udid, app_id, date // 100 ORDER BY
      "timestamp" ASC NULLS LAST, channel ASC NULLS LAST, device_type ASC NULLS LAST,
      country ASC NULLS LAST, version ASC NULLS LAST, group_id ASC NULLS LAST,
      user_type ASC NULLS LAST, level ASC NULLS LAST, scene_id ASC NULLS LAST,
      action_type ASC NULLS LAST) AS rn
    FROM act) WHERE rn = 1
),
dnu AS (
  SELECT channel, app_id, date, device_type, country, version, group_id, CAST(count(*) AS BIGINT) AS num
  FROM ins GROUP BY ALL
),
returners AS (
  SELECT i.udid, i.app_id, i.date, i.channel, i.device_type, i.country, i.version, i.group_id,
         CAST(h.horizon AS INTEGER) AS horizon,
         CAST(strftime(make_date(i.date // 10000, (i.date // 100) % 100, i.date % 100) + CAST(h.horizon AS INTEGER), '%Y%m%d') AS INTEGER) AS return_date
  FROM ins i CROSS JOIN (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 14, 30]) AS horizon) h
  WHERE EXISTS (SELECT 1 FROM act a WHERE a.udid = i.udid AND a.app_id = i.app_id
    AND a.date = CAST(strftime(make_date(i.date // 10000, (i.date // 100) % 100, i.date % 100) + CAST(h.horizon AS INTEGER), '%Y%m%d') AS INTEGER))
),
retained AS (
  SELECT channel, app_id, date, device_type, country, version, group_id, horizon,
         CAST(count(*) AS BIGINT) AS retained_num
  FROM returners GROUP BY ALL
),
attached AS (
  SELECT r.channel, r.app_id, r.date, r.device_type, r.country, r.version, r.group_id, r.horizon,
         d.num AS dnu, r.retained_num
  FROM retained r JOIN dnu d ON r.channel IS NOT DISTINCT FROM d.channel AND r.app_id IS NOT DISTINCT FROM d.app_id
    AND r.date = d.date AND r.device_type IS NOT DISTINCT FROM d.device_type
    AND r.country IS NOT DISTINCT FROM d.country AND r.version IS NOT DISTINCT FROM d.version
    AND r.group_id IS NOT DISTINCT FROM d.group_id
),
wide AS (
  SELECT channel, app_id, date, device_type, country, version, group_id, max(dnu) AS dnu,
    CAST(max(CASE WHEN horizon = 1 THEN retained_num END) AS BIGINT) AS retained_num_1,
    CAST(max(CASE WHEN horizon = 2 THEN retained_num END) AS BIGINT) AS retained_num_2,
    CAST(max(CASE WHEN horizon = 3 THEN retained_num END) AS BIGINT) AS retained_num_3,
    CAST(max(CASE WHEN horizon = 4 THEN retained_num END) AS BIGINT) AS retained_num_4,
    CAST(max(CASE WHEN horizon = 5 THEN retained_num END) AS BIGINT) AS retained_num_5,
    CAST(max(CASE WHEN horizon = 6 THEN retained_num END) AS BIGINT) AS retained_num_6,
    CAST(max(CASE WHEN horizon = 7 THEN retained_num END) AS BIGINT) AS retained_num_7,
    CAST(max(CASE WHEN horizon = 14 THEN retained_num END) AS BIGINT) AS retained_num_14,
    CAST(max(CASE WHEN horizon = 30 THEN retained_num END) AS BIGINT) AS retained_num_30
  FROM attached GROUP BY ALL
)
