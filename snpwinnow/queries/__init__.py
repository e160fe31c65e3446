"""Predefined queries. Each takes a SparkSession and the input table folder and returns a DataFrame.

Queries that write files use a new folder under the session's checkpoint directory. The ``*_sql``
modules contain equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
