SELECT date, CAST(strftime(ms, '%Y%m%d') AS INTEGER) AS month_start, CAST(strftime(me, '%Y%m%d') AS INTEGER) AS month_end,
  strftime(ms, '%Y-%m-%d 00:00:00') AS month_start_time, strftime(me, '%Y-%m-%d 23:59:59') AS month_end_time,
  CAST((date_diff('day', DATE '1970-01-01', ms) * 86400 - 28800) * 1000 AS BIGINT) AS month_start_ms,
  CAST((date_diff('day', DATE '1970-01-01', me) * 86400 - 28800) * 1000 + 86399999 AS BIGINT) AS month_end_ms
FROM (SELECT DISTINCT CAST(year * 10000 + month * 100 + day AS INTEGER) AS date, CAST(date_trunc('month', make_date(year, month, day)) AS DATE) AS ms,
        last_day(make_date(year, month, day)) AS me FROM game_events)
