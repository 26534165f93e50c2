"""Predefined queries over a data folder. Each takes `(spark, folder)` and returns a DataFrame with a flat schema.

Queries that write data use a new directory under `spark.checkpoint.dir`. Where a query can be
expressed in SQL, the sibling `<name>_sql` module holds an equivalent DuckDB statement, and the
tests compare the two results.
"""
