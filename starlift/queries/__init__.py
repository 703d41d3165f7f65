"""Predefined queries that run the library's jobs on a folder of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate output goes to a new
folder in the session's scratch space. Each module has a companion ``<module>_sql`` with equivalent
DuckDB SQL; the tests compare their results.
"""
