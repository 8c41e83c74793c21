"""Predefined queries: functions of (spark, data_dir) that return a DataFrame.

`data_dir` holds the input tables as `<name>.parquet`. A query that runs a job points it at a new
scratch location and returns the job's output, so it doubles as a dry run of that job.
The `sql` folder has equivalent DuckDB queries as an independent check.
"""
