SELECT channel, app_id, date, device_type, country, version, group_id, CAST(count(channel) AS BIGINT) AS num
FROM ins GROUP BY ALL
