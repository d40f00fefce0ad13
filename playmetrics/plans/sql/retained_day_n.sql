SELECT * FROM retained
