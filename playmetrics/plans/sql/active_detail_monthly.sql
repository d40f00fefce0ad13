SELECT udid, channel, app_id, "timestamp", device_type, action_type, version, country, group_id,
       user_type, level, custom_dot_event, scene_id, date FROM act_month
