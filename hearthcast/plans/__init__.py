"""Batch jobs, grouped by domain.

A job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write tables
also take an output directory, which defaults to a temporary one scoped to the application.
The ``.sql`` files next to the jobs define their expected results as DuckDB queries.
"""
