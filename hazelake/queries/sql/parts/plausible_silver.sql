SELECT * FROM silver_measurements WHERE value BETWEEN 0 AND 999
