"""Models trained on sales history and master data."""
