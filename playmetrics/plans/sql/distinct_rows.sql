SELECT DISTINCT useid, name, live, gender, createtime FROM member_profiles
