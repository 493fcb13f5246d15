"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist tables write them to a new scratch directory and return the data read back. Each
module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
