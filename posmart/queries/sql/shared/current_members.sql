-- Each member as last delivered.
SELECT * FROM delivered_members
QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY member_code)
