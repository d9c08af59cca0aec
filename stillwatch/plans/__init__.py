"""Predefined jobs and reports. Each runs as ``name(spark, data_dir)`` on a directory of tables.

Jobs that write tables accept an ``output`` directory. By default they write to a new directory
under ``spark.checkpoint.dir`` that exists for the lifetime of the application.

The ``*_sql`` modules contain equivalent DuckDB SQL queries, which the tests use as a reference.
"""
