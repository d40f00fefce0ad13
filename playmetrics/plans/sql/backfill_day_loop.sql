SELECT 'dnu' AS report, channel, app_id, date, device_type, country, version, group_id,
       CAST(NULL AS VARCHAR) AS user_type, CAST(NULL AS INTEGER) AS horizon, num, CAST(NULL AS BIGINT) AS dnu
FROM dnu
UNION ALL
SELECT 'dau', channel, app_id, date, device_type, country, version, group_id, user_type, NULL,
       CAST(count(*) AS BIGINT), NULL FROM act GROUP BY ALL
UNION ALL
SELECT 'wau', channel, app_id, date, device_type, country, version, group_id, user_type, NULL,
       CAST(count(*) AS BIGINT), NULL FROM act_week GROUP BY ALL
UNION ALL
SELECT 'mau', channel, app_id, date, device_type, country, version, group_id, user_type, NULL,
       CAST(count(*) AS BIGINT), NULL FROM act_month GROUP BY ALL
UNION ALL
SELECT 'retention', channel, app_id, date, device_type, country, version, group_id, NULL, horizon,
       retained_num, dnu FROM attached
