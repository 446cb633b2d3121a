"""Job definitions, with one package per subject area.

In each package, ``jobs`` holds the entry points that take ``(spark, data_dir)`` and read and write
tables; the other modules hold the DataFrame transformations. A job that writes takes an ``out_dir``
for its :class:`~birthroll.sources.store.TableStore`, defaulting to a new scratch directory.
The ``.sql`` files are equivalent DuckDB queries that the tests use as a reference.
"""
