"""Recipes and batch jobs that apply the operators and models to the listing tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables, reports,
models or prediction files also take an ``out_dir``. Each ``*_sql`` module provides a DuckDB SQL
reference implementation of the corresponding job module, which the tests use to verify its results.
"""
