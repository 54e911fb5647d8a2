SELECT * FROM offered
