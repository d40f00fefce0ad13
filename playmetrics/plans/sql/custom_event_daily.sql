SELECT appId AS app_id, CAST(year * 10000 + month * 100 + day AS INTEGER) AS date,
  customDotEvent AS event, count(*) AS events, count(DISTINCT coalesce('u' || udid, '')) AS users
FROM (SELECT DISTINCT * FROM game_events) WHERE actionType = 'customDot' GROUP BY ALL
