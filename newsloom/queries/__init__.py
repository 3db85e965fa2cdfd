"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write output take an optional ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that apply a model use the latest version in the input tables, or the
latest version published to ``store_dir`` by a training job; pass ``version`` to select a different one.

A ``*_SQL`` constant next to a query is its reference implementation in DuckDB
SQL; the tests check that both return the same result.
"""
