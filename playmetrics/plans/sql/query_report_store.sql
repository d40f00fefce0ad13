SELECT channel, app_id, date, device_type, country, version, group_id, user_type, num FROM dau_store WHERE app_id = 'PX345' AND date BETWEEN 20260301 AND 20260307
