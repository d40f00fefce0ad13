, counted AS (
  SELECT channel, app_id, date, device_type, country, version, group_id, user_type, count(*) AS num
  FROM act WHERE date <= (SELECT max(date) FROM dau_store) GROUP BY ALL),
published AS (
  SELECT channel, app_id, date, device_type, country, version, group_id, user_type,
    count(*) AS stored_rows, CAST(sum(num) AS BIGINT) AS stored_num
  FROM dau_store WHERE date IN (SELECT date FROM ev) GROUP BY ALL)
SELECT * FROM (
  SELECT p.channel, p.app_id, p.date, p.device_type, p.country, p.version, p.group_id, p.user_type,
    CASE WHEN c.num IS NULL THEN 'unexpected' WHEN stored_rows > 1 THEN 'repeated'
         WHEN stored_num <> c.num THEN 'stale' END AS status, stored_rows, stored_num, c.num
  FROM published p LEFT JOIN counted c ON (p.app_id, p.date, p.group_id) = (c.app_id, c.date, c.group_id)
    AND p.channel IS NOT DISTINCT FROM c.channel AND p.device_type IS NOT DISTINCT FROM c.device_type
    AND p.country IS NOT DISTINCT FROM c.country AND p.version IS NOT DISTINCT FROM c.version
    AND p.user_type IS NOT DISTINCT FROM c.user_type)
WHERE status IS NOT NULL
UNION ALL
SELECT c.channel, c.app_id, c.date, c.device_type, c.country, c.version, c.group_id, c.user_type,
  'missing', 0, NULL, c.num
FROM counted c WHERE NOT EXISTS (SELECT 1 FROM published p
  WHERE (p.date, p.group_id) = (c.date, c.group_id) AND p.app_id IS NOT DISTINCT FROM c.app_id
    AND p.channel IS NOT DISTINCT FROM c.channel AND p.device_type IS NOT DISTINCT FROM c.device_type
    AND p.country IS NOT DISTINCT FROM c.country AND p.version IS NOT DISTINCT FROM c.version
    AND p.user_type IS NOT DISTINCT FROM c.user_type)
