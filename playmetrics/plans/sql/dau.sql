SELECT channel, app_id, date, device_type, country, version, group_id, user_type, CAST(count(*) AS BIGINT) AS num
FROM act GROUP BY ALL
