"""Batch jobs that compute a result from a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Report jobs only build a query plan.
Jobs that also take ``output_dir`` write their tables there and return the stored rows; if it is
omitted, they use a new directory under ``spark.checkpoint.dir``.

Each subpackage includes ``.sql`` files that define its jobs' results in plain SQL.
"""
