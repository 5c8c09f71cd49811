"""Runnable jobs: each reads the stored tables under ``root`` and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
tables (``<root>/<table>.parquet``); parameters default to the reporting
period's as-of time. Jobs that store tables or run streams keep their output
below the session's shared folder (``spark.checkpoint.dir``).
"""
