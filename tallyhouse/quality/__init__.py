"""Data quality checks, cross-layer reconciliations, and source data audits."""
