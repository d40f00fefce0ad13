SELECT * FROM attached
WHERE CAST(strftime(make_date(date // 10000, (date // 100) % 100, date % 100) + horizon, '%Y%m%d') AS INTEGER) = 20260401
