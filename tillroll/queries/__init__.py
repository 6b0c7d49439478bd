"""Predefined queries over a folder of the shop's tables. Each takes ``(spark, data_dir)``.

Queries that write marts, models or streaming state use their own scratch folder and return the written
data. To keep that output, call the underlying job with your own output folder.

Each query module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as the
reference implementation.
"""
