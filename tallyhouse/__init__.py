"""Tallyhouse: a tested star schema and retail analytics over invoice lines, on Spark."""

__version__ = "0.1.0"
