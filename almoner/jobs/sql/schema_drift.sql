SELECT * FROM bronze_drift
