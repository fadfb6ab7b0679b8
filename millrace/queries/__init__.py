"""Predefined queries that run the jobs and reports on a folder of captured Parquet tables.

Each query takes a session and the folder, and returns a DataFrame. Jobs perform real writes, in a new scratch
directory under `spark.checkpoint.dir`. Each module has a companion `_sql` module with equivalent
DuckDB SQL, which the tests use as a reference.
"""
