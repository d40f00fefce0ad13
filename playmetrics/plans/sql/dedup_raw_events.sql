SELECT DISTINCT udid, appId, deviceType, channel, userType, sceneId, version, actionType, localTimeZone, localTime, sessionFlag, level, customDotEvent, groupId, confVersion, actionsource, deviceModel, osVersion, currency, purchasecost, purchaseitem, v1, v2, v3, v4, v5, v6, v7, v8, "timestamp", ip, country, city, year, month, day FROM game_events
