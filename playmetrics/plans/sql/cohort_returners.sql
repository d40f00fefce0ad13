SELECT udid, app_id, date, horizon, return_date FROM returners
