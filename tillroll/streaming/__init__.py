"""Structured Streaming jobs that read directories of incoming Parquet files.

Each job processes the available files and stops. Its checkpoint is stored in the warehouse alongside
its tables, so the next run resumes without losing or duplicating rows.

These jobs must never drop late rows, so they cannot use watermarks to evict state. State that would
grow with the data is kept in a persisted table instead of executor memory.
"""
