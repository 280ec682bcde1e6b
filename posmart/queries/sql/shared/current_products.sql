-- Each product as last delivered.
SELECT * FROM delivered_products
QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY jan_code)
