SELECT date, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT CAST(year * 10000 + month * 100 + day AS INTEGER) AS date, count(*) AS n FROM game_events
      GROUP BY udid, appId, deviceType, channel, userType, sceneId, version, actionType, localTimeZone, localTime,
        sessionFlag, level, customDotEvent, groupId, confVersion, actionsource, deviceModel, osVersion, currency,
        purchasecost, purchaseitem, v1, v2, v3, v4, v5, v6, v7, v8, "timestamp", ip, country, city, year, month, day)
GROUP BY date
