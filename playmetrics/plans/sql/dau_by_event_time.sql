, evt AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (date), CAST(strftime((DATE '1970-01-01' + CAST(floor(("timestamp" + 28800000) / 86400000) AS INTEGER)), '%Y%m%d') AS INTEGER) AS date,
      row_number() OVER (PARTITION BY udid, app_id, (DATE '1970-01-01' + CAST(floor(("timestamp" + 28800000) / 86400000) AS INTEGER)) ORDER BY
      "timestamp" ASC NULLS LAST, channel ASC NULLS LAST, device_type ASC NULLS LAST,
      country ASC NULLS LAST, version ASC NULLS LAST, group_id ASC NULLS LAST,
      user_type ASC NULLS LAST, level ASC NULLS LAST, scene_id ASC NULLS LAST,
      action_type ASC NULLS LAST) AS rn
    FROM ev WHERE action_type IN ('install', 'active') AND "timestamp" IS NOT NULL) WHERE rn = 1
)
SELECT channel, app_id, date, device_type, country, version, group_id, user_type, CAST(count(*) AS BIGINT) AS num
FROM evt GROUP BY ALL
