SELECT * FROM retention_store
WHERE date NOT IN (SELECT DISTINCT CAST(year * 10000 + month * 100 + day AS INTEGER) FROM game_events)
UNION ALL
SELECT * FROM wide
