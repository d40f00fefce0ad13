SELECT appId AS app_id, CAST(year * 10000 + month * 100 + day AS INTEGER) AS date, currency,
  count(*) AS purchases, count(*) FILTER (WHERE amount IS NULL) AS unreadable,
  count(DISTINCT coalesce('u' || udid, '')) AS payers,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(24, 2)) AS revenue
FROM (SELECT *, CASE WHEN regexp_full_match(purchasecost, '[0-9]{1,12}([.][0-9]{1,2})?')
                     THEN CAST(purchasecost AS DECIMAL(14, 2)) END AS amount
      FROM (SELECT DISTINCT * FROM game_events) WHERE purchasecost IS NOT NULL)
GROUP BY ALL
