"""Idempotent loading of sheets, CSV exports and the stock code lookup into the warehouse."""
