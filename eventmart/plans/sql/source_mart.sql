SELECT * FROM maintained_mart
