"""Batch jobs grouped by domain. Each takes a session and source directory and returns a DataFrame.

Jobs that write tables also take ``output_dir``. The ``.sql`` file named after a job is an
independent reference implementation in DuckDB SQL; the tests compare the two results.
"""
