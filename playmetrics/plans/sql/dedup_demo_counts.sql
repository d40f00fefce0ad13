SELECT CAST((SELECT count(*) FROM member_profiles) AS BIGINT) AS total_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM member_profiles)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT live, gender FROM member_profiles)) AS BIGINT) AS distinct_live_gender
