SELECT channel, app_id, date, device_type, country, version, group_id, user_type, num FROM dau_store
UNION ALL
SELECT channel, app_id, date, device_type, country, version, group_id, user_type, CAST(count(*) AS BIGINT)
FROM act WHERE date BETWEEN 20260320 AND 20260325 GROUP BY ALL
