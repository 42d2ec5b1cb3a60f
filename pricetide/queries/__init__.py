"""Predefined queries: each takes ``(spark, data_dir)`` and uses the default parameters.

``data_dir`` contains the raw tables listed in ``pricetide.sources.tables``. Queries that run a job
publish to scratch space and read the output back. To set the output root or any other
parameter, call the job or operator directly.

Each query that can be expressed in SQL has a ``.sql`` file next to it that defines the same result
in plain DuckDB SQL. The tests validate each query against its definition.
"""
