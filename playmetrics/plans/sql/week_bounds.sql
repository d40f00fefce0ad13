SELECT date, CAST(strftime(ws, '%Y%m%d') AS INTEGER) AS week_start, CAST(strftime(ws + 6, '%Y%m%d') AS INTEGER) AS week_end,
  CAST((date_diff('day', DATE '1970-01-01', ws) * 86400 - 28800) * 1000 AS BIGINT) AS week_start_ms,
  CAST((date_diff('day', DATE '1970-01-01', ws + 6) * 86400 - 28800) * 1000 + 86399999 AS BIGINT) AS week_end_ms
FROM (SELECT DISTINCT CAST(year * 10000 + month * 100 + day AS INTEGER) AS date, CAST(date_trunc('week', make_date(year, month, day)) AS DATE) AS ws FROM game_events)
