"""Runnable jobs.  Each takes ``(spark, root)``, where ``root`` is a folder
holding the input tables as ``<name>.parquet``, and returns a DataFrame."""
