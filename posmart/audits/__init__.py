"""Data quality audits for deliveries, master data and refreshes."""
