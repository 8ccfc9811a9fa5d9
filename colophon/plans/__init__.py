"""Named queries over a data directory.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. It
passes the directory's tables (see ``sources.tables``) to an operator or a job; job output goes to
a new scratch path in the shared directory. ``python -m colophon list`` lists all queries.

Where a query can be expressed in SQL, a ``*_SQL`` constant follows the function. This is an
independent DuckDB reference implementation over the same tables, and the tests compare the two.
"""
