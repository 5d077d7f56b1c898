"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Stateful jobs also take ``store_dir``; if it is omitted, they use a new scratch directory.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
