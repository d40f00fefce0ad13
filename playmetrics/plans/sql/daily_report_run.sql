, wk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (date), 20260309 AS date,
      row_number() OVER (PARTITION BY udid, app_id ORDER BY "timestamp" ASC NULLS LAST, channel ASC NULLS LAST, device_type ASC NULLS LAST,
      country ASC NULLS LAST, version ASC NULLS LAST, group_id ASC NULLS LAST,
      user_type ASC NULLS LAST, level ASC NULLS LAST, scene_id ASC NULLS LAST,
      action_type ASC NULLS LAST) AS rn
    FROM act WHERE date BETWEEN 20260309 AND 20260315) WHERE rn = 1
),
mo AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (date), 20260301 AS date,
      row_number() OVER (PARTITION BY udid, app_id ORDER BY "timestamp" ASC NULLS LAST, channel ASC NULLS LAST, device_type ASC NULLS LAST,
      country ASC NULLS LAST, version ASC NULLS LAST, group_id ASC NULLS LAST,
      user_type ASC NULLS LAST, level ASC NULLS LAST, scene_id ASC NULLS LAST,
      action_type ASC NULLS LAST) AS rn
    FROM act WHERE date BETWEEN 20260301 AND 20260315) WHERE rn = 1
)
SELECT 'dnu' AS report, channel, app_id, date, device_type, country, version, group_id,
       CAST(NULL AS VARCHAR) AS user_type, CAST(NULL AS INTEGER) AS horizon, num, CAST(NULL AS BIGINT) AS dnu
FROM (SELECT * FROM dnu WHERE date = 20260315)
UNION ALL
SELECT 'dau', channel, app_id, date, device_type, country, version, group_id, user_type, NULL,
       CAST(count(*) AS BIGINT), NULL FROM (SELECT * FROM act WHERE date = 20260315) GROUP BY ALL
UNION ALL
SELECT 'wau', channel, app_id, date, device_type, country, version, group_id, user_type, NULL,
       CAST(count(*) AS BIGINT), NULL FROM wk GROUP BY ALL
UNION ALL
SELECT 'mau', channel, app_id, date, device_type, country, version, group_id, user_type, NULL,
       CAST(count(*) AS BIGINT), NULL FROM mo GROUP BY ALL
UNION ALL
SELECT 'retention', channel, app_id, date, device_type, country, version, group_id, NULL, horizon,
       retained_num, dnu FROM (SELECT * FROM attached WHERE CAST(strftime(make_date(date // 10000, (date // 100) % 100, date % 100) + horizon, '%Y%m%d') AS INTEGER) = 20260315)
