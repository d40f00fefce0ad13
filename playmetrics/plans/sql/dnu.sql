SELECT * FROM dnu
