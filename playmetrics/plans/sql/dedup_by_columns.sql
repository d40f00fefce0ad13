SELECT useid, name, live, gender, createtime FROM (
  SELECT *, row_number() OVER (PARTITION BY live, gender ORDER BY useid ASC NULLS LAST, name ASC NULLS LAST,
    createtime ASC NULLS LAST) AS rn FROM member_profiles) WHERE rn = 1
