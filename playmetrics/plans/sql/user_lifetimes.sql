SELECT a.udid, a.app_id, min(a.date) AS first_day, max(a.date) AS last_day, count(*) AS active_days,
  (SELECT count(*) FROM ins i WHERE i.udid = a.udid AND i.app_id = a.app_id) AS install_days,
  first(a.channel ORDER BY a.date) AS first_channel, last(a.version ORDER BY a.date) AS last_version
FROM act a WHERE a.udid IS NOT NULL AND a.app_id IS NOT NULL GROUP BY a.udid, a.app_id
