, happened AS (
  SELECT * REPLACE (CAST(strftime(DATE '1970-01-01' + CAST(floor(("timestamp" + 28800000) / 86400000) AS INTEGER),
                                  '%Y%m%d') AS INTEGER) AS date),
    DATE '1970-01-01' + CAST(floor(("timestamp" + 28800000) / 86400000) AS INTEGER) AS d
  FROM ev WHERE "timestamp" IS NOT NULL AND action_type IN ('install', 'active')),
joined AS (
  SELECT * FROM happened WHERE action_type = 'install'
  QUALIFY row_number() OVER (PARTITION BY udid, app_id, d ORDER BY "timestamp", channel NULLS LAST,
    device_type NULLS LAST, country NULLS LAST, version NULLS LAST, group_id) = 1),
days AS (SELECT DISTINCT udid, app_id, d FROM happened)
SELECT j.channel, j.app_id, j.date, j.device_type, j.country, j.version, j.group_id, h.horizon,
  count(*) AS dnu, count(a.d) AS retained_num
FROM joined j CROSS JOIN (SELECT CAST(unnest([1, 2, 3, 4, 5, 6, 7, 14, 30]) AS INTEGER) AS horizon) h
LEFT JOIN days a ON a.udid = j.udid AND a.app_id = j.app_id AND a.d = j.d + h.horizon
GROUP BY ALL HAVING count(a.d) > 0
