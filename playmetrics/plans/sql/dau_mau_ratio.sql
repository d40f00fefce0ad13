SELECT d.app_id, d.date, CAST(count(*) AS BIGINT) AS dau,
  CAST((SELECT count(DISTINCT struct_pack(u := m.udid)) FROM act m WHERE m.app_id IS NOT DISTINCT FROM d.app_id
        AND m.date BETWEEN (d.date // 100) * 100 + 1 AND d.date) AS BIGINT) AS mau_to_date,
  CAST(count(*) / (SELECT count(DISTINCT struct_pack(u := m.udid)) FROM act m WHERE m.app_id IS NOT DISTINCT FROM d.app_id
        AND m.date BETWEEN (d.date // 100) * 100 + 1 AND d.date) AS DOUBLE) AS ratio
FROM act d GROUP BY d.app_id, d.date
