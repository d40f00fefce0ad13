SELECT ts_ms, strftime(w, '%Y-%m-%d %H:%M:%S') AS iso, strftime(w, '%Y/%m/%d %H:%M') AS en,
  strftime(w, '%Y年%m月%d日 %H:%M:%S') AS cn, strftime(w, '%Y年%m月') AS month_cn
FROM (SELECT DISTINCT "timestamp" AS ts_ms,
  TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor("timestamp" / 1000) AS BIGINT) + 28800) AS w
  FROM game_events WHERE "timestamp" IS NOT NULL)
