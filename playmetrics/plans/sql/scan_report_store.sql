SELECT channel, app_id, date, device_type, country, version, group_id, user_type, num FROM dau_store
