SELECT CAST(year * 10000 + month * 100 + day AS INTEGER) AS date, CAST(date_diff('day', (DATE '1970-01-01' + CAST(floor(("timestamp" + 28800000) / 86400000) AS INTEGER)), make_date(year, month, day)) AS INTEGER) AS lag_days,
  CAST(count(*) AS BIGINT) AS rows FROM game_events GROUP BY ALL
