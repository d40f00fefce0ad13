SELECT appId AS app_id, level,
  count(*) FILTER (WHERE customDotEvent = 'levelStart') AS starts,
  count(*) FILTER (WHERE customDotEvent = 'levelPass') AS passes,
  count(*) FILTER (WHERE customDotEvent = 'levelFail') AS fails,
  count(DISTINCT coalesce('u' || udid, '')) AS players,
  count(DISTINCT coalesce('u' || udid, '')) FILTER (WHERE customDotEvent = 'levelPass') AS passed_players,
  CAST(passed_players AS DOUBLE) / players AS pass_rate
FROM (SELECT DISTINCT * FROM game_events)
WHERE actionType = 'customDot' AND customDotEvent IN ('levelStart', 'levelPass', 'levelFail')
GROUP BY ALL
