"""Ready-to-run queries and jobs.

Each query is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and returns a lazy result. Where a query's
answer can be stated in plain SQL, the SQL sits beside it as a constant named
``<QUERY>_SQL``; it is written for DuckDB over views named after the tables
and serves as an independent check in the tests.
"""
