"""Predefined queries, each a function of ``(spark, data_dir)`` over a directory of input tables.

Queries that load or merge data write to a new store under the session's scratch directory and return the result
read back from it. Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
