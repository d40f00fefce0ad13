SELECT date, n, CAST(strftime(make_date(date // 10000, (date // 100) % 100, date % 100) - n, '%Y%m%d') AS INTEGER) AS before_date
FROM (SELECT DISTINCT CAST(year * 10000 + month * 100 + day AS INTEGER) AS date FROM game_events)
CROSS JOIN (SELECT CAST(unnest([1, 2, 3, 4, 5, 6, 7, 14, 30]) AS INTEGER) AS n)
