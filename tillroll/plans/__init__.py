"""Predefined queries: functions that take a SparkSession and a dataset directory and return a DataFrame.

Each query passes the input tables to an operator or job with standard parameters. Jobs run in a temporary
warehouse. Queries that can be expressed in plain SQL have a matching DuckDB reference query, written
independently of the Spark code; the tests compare the two results.
"""
