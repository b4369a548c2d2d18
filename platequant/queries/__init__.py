"""Predefined queries and jobs over a directory of laboratory tables.

Each public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
tables or files use a new directory under ``spark.checkpoint.dir`` and return the written data.
"""
