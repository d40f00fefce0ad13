, starts AS (SELECT DISTINCT udid, appId AS app_id, "timestamp" AS t FROM game_events
             WHERE actionType = 'sessionIn' AND udid IS NOT NULL AND appId IS NOT NULL AND "timestamp" IS NOT NULL),
stops AS (SELECT DISTINCT udid, appId AS app_id, "timestamp" AS t FROM game_events
          WHERE actionType = 'sessionOut' AND udid IS NOT NULL AND appId IS NOT NULL AND "timestamp" IS NOT NULL),
paired AS (
  SELECT s.udid, s.app_id, s.t, min(o.t) AS stop,
    (SELECT min(n.t) FROM starts n WHERE n.udid = s.udid AND n.app_id = s.app_id AND n.t > s.t) AS next_start
  FROM starts s LEFT JOIN stops o ON o.udid = s.udid AND o.app_id = s.app_id AND o.t > s.t
  GROUP BY s.udid, s.app_id, s.t),
sessions AS (
  SELECT udid, app_id, t,
    CASE WHEN stop - t <= 86400000 AND (next_start IS NULL OR next_start >= stop) THEN stop - t END AS length
  FROM paired)
SELECT app_id,
  CAST(strftime(DATE '1970-01-01' + CAST(floor((t + 28800000) / 86400000) AS INTEGER), '%Y%m%d') AS INTEGER) AS date,
  count(*) AS sessions, count(*) FILTER (WHERE length IS NULL) AS open_sessions,
  count(DISTINCT udid) AS players, CAST(coalesce(sum(length), 0) AS BIGINT) AS play_ms
FROM sessions GROUP BY ALL
