SELECT udid, appId, actionType, "timestamp", year, month, day,
  CASE WHEN udid IS NULL THEN 'null_udid' WHEN appId IS NULL THEN 'null_app'
       WHEN actionType IS NULL THEN 'null_action' ELSE 'null_timestamp' END AS reason
FROM game_events WHERE udid IS NULL OR appId IS NULL OR actionType IS NULL OR "timestamp" IS NULL
