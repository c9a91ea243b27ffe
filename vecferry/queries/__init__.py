"""Predefined queries over a snapshot directory. Each is a function of ``(spark, data_dir)``.

The directory holds the catalogs and rows of a source and a target store as Parquet tables. A
query that writes uses a new target in the shared scratch directory and returns the data read
back from it. The snapshot itself is never modified.

Each module has a companion ``<module>_sql`` with the expected results in DuckDB SQL, for tests.
"""
