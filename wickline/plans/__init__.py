"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that persist tables write
them to ``out_dir``, which defaults to a new scratch directory. Each query module has a matching ``*_sql``
module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
