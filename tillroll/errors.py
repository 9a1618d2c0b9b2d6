"""Exceptions that callers can handle separately from Spark errors."""


class DataCheckError(RuntimeError):
    """Raised to abort a job when a data quality check fails on loaded or cleaned data."""


class MissingTableError(LookupError):
    """Raised when a table expected from an upstream step does not exist."""
