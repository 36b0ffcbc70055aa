"""Predefined queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

A query that wraps a job runs it in a new scratch directory and returns its main output. The
``*_sql`` module next to a query module holds DuckDB SQL reference implementations, which the
tests compare results against.
"""
