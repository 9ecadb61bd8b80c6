"""Batch jobs. Each takes a SparkSession and an input directory, and returns its main result.

Jobs that modify or publish tables also take `output_dir` and commit one snapshot there. They always start from the
input, so rerunning after an interruption is idempotent. The `sql` directory contains DuckDB reference queries for
most jobs, which the tests compare results against.
"""
