"""Streaming jobs that incrementally maintain warehouse tables.

Lines can arrive months late and must not be dropped, so no stream uses a watermark. State accessed
by key is kept in Spark's state store. State accessed by time is kept in month-partitioned tables,
where each micro-batch reads and rewrites only the affected partitions.
"""
