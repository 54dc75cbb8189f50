SELECT DISTINCT * FROM sold
