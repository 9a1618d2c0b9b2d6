"""Batch jobs that read and validate inputs and write results to a warehouse. All jobs are safe to rerun."""
