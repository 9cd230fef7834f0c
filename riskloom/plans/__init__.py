"""End-to-end jobs and predefined ``(spark, data_dir)`` queries over the standard tables.

Queries that write tables also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module is a readable DuckDB SQL reference implementation of
the corresponding Spark module, which the tests use to verify its results.
"""
