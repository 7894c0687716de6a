"""Multi-step pipelines over stored tables: full builds, incremental loads and nightly refresh."""
