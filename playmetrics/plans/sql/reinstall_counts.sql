SELECT app_id, CAST(count(*) AS BIGINT) AS installers,
  CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS reinstallers, CAST(sum(n) AS BIGINT) AS install_days
FROM (SELECT udid, app_id, count(*) AS n FROM ins GROUP BY ALL) GROUP BY app_id
