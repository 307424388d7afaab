"""Named queries over a directory of fleet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job do so on a copy
in scratch space, so they act as a dry run and never modify ``data_dir``. Each module's companion
``*_sql`` module provides equivalent DuckDB SQL, used as a reference by the tests.
"""
