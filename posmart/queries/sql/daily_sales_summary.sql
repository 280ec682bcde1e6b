SELECT * FROM summary_days ORDER BY purchase_date DESC
