SELECT * FROM eligible
