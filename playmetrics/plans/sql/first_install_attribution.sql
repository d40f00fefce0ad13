SELECT app_id, channel, CAST(count(*) AS BIGINT) AS users FROM (
  SELECT *, row_number() OVER (PARTITION BY udid, app_id ORDER BY date) AS rn FROM ins) WHERE rn = 1 GROUP BY ALL
