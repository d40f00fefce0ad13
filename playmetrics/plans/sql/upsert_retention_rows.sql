, src AS (
  SELECT channel, app_id, date, device_type, country, version, group_id, max(dnu) AS dnu,
    CAST(max(CASE WHEN horizon = 1 THEN retained_num END) AS BIGINT) AS retained_num_1,
    CAST(max(CASE WHEN horizon = 2 THEN retained_num END) AS BIGINT) AS retained_num_2,
    CAST(max(CASE WHEN horizon = 3 THEN retained_num END) AS BIGINT) AS retained_num_3,
    CAST(max(CASE WHEN horizon = 4 THEN retained_num END) AS BIGINT) AS retained_num_4,
    CAST(max(CASE WHEN horizon = 5 THEN retained_num END) AS BIGINT) AS retained_num_5,
    CAST(max(CASE WHEN horizon = 6 THEN retained_num END) AS BIGINT) AS retained_num_6,
    CAST(max(CASE WHEN horizon = 7 THEN retained_num END) AS BIGINT) AS retained_num_7,
    CAST(max(CASE WHEN horizon = 14 THEN retained_num END) AS BIGINT) AS retained_num_14,
    CAST(max(CASE WHEN horizon = 30 THEN retained_num END) AS BIGINT) AS retained_num_30
  FROM attached
  WHERE CAST(strftime(make_date(date // 10000, (date // 100) % 100, date % 100) + horizon, '%Y%m%d') AS INTEGER) = 20260310
  GROUP BY ALL
)
SELECT COALESCE(t.channel, s.channel) AS channel, COALESCE(t.app_id, s.app_id) AS app_id, COALESCE(t.date, s.date) AS date, COALESCE(t.device_type, s.device_type) AS device_type, COALESCE(t.country, s.country) AS country, COALESCE(t.version, s.version) AS version, COALESCE(t.group_id, s.group_id) AS group_id, COALESCE(s.dnu, t.dnu) AS dnu, COALESCE(s.retained_num_1, t.retained_num_1) AS retained_num_1, COALESCE(s.retained_num_2, t.retained_num_2) AS retained_num_2, COALESCE(s.retained_num_3, t.retained_num_3) AS retained_num_3, COALESCE(s.retained_num_4, t.retained_num_4) AS retained_num_4, COALESCE(s.retained_num_5, t.retained_num_5) AS retained_num_5, COALESCE(s.retained_num_6, t.retained_num_6) AS retained_num_6, COALESCE(s.retained_num_7, t.retained_num_7) AS retained_num_7, COALESCE(s.retained_num_14, t.retained_num_14) AS retained_num_14, COALESCE(s.retained_num_30, t.retained_num_30) AS retained_num_30
FROM retention_store t FULL OUTER JOIN src s ON t.channel IS NOT DISTINCT FROM s.channel AND t.app_id IS NOT DISTINCT FROM s.app_id AND t.date IS NOT DISTINCT FROM s.date AND t.device_type IS NOT DISTINCT FROM s.device_type AND t.country IS NOT DISTINCT FROM s.country AND t.version IS NOT DISTINCT FROM s.version AND t.group_id IS NOT DISTINCT FROM s.group_id
