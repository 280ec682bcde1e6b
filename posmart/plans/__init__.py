"""Batch jobs that modify a warehouse: setup, load, refresh, retry, purge and backup."""
