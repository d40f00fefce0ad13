SELECT app_id, date, version, users, CAST(users / sum(users) OVER (PARTITION BY app_id, date) AS DOUBLE) AS share
FROM (SELECT app_id, date, version, CAST(count(*) AS BIGINT) AS users FROM act GROUP BY ALL)
