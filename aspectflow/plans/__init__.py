"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the data directory. Any writes go to ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with equivalent DuckDB SQL for the tests.
"""
