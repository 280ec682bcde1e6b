"""Data sources: feed definitions, uploaded files, extracts and warehouse tables."""
