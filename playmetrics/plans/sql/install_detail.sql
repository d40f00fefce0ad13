SELECT * FROM ins
