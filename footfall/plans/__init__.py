"""Predefined queries over a directory of Parquet tables.

Each query is a function `(spark, data_dir) -> DataFrame` that runs operators or jobs on the
directory's tables with the standard parameters. Queries that write output use a new scratch
directory and return the data read back from it. Where a query can be expressed in SQL, the adjacent
`<QUERY>_SQL` constant holds an independent DuckDB reference implementation, and the tests compare
the two results.
"""
