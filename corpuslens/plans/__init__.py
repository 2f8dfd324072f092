"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write files also accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with DuckDB reference queries
for the results that SQL can express. The tests validate the jobs against these queries.
"""
