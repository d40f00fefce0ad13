SELECT date, CAST(isodow(make_date(date // 10000, (date // 100) % 100, date % 100)) AS INTEGER) AS weekday,
  ['星期一', '星期二', '星期三', '星期四', '星期五', '星期六', '星期日'][isodow(make_date(date // 10000, (date // 100) % 100, date % 100))] AS name_cn,
  ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][isodow(make_date(date // 10000, (date // 100) % 100, date % 100))] AS name_en,
  ['Mon.', 'Tues.', 'Wed.', 'Thur.', 'Fri.', 'Sat.', 'Sun.'][isodow(make_date(date // 10000, (date // 100) % 100, date % 100))] AS short,
  isodow(make_date(date // 10000, (date // 100) % 100, date % 100)) >= 6 AS is_weekend
FROM (SELECT DISTINCT CAST(year * 10000 + month * 100 + day AS INTEGER) AS date FROM game_events)
