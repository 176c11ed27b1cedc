"""Predefined queries over a graph dataset.

Each query takes a SparkSession and the directory containing the tables defined in
:mod:`edgewalk.sources.tables`, and returns a DataFrame. All writes go to new paths under
``spark.checkpoint.dir``. Each query module has a matching ``*_sql`` module with equivalent DuckDB
SQL, which the tests use as a reference.
"""
