"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Each query runs operators or a full job on the directory's tables. Jobs write under `spark.checkpoint.dir`, so a
query shows the job's output without modifying its input. The `..._sql` modules provide independent reference
implementations in DuckDB SQL for the tests to compare against.
"""
