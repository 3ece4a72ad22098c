"""Predefined jobs that run on a directory of input tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each `_sql` module holds DuckDB SQL reference implementations of the jobs in the corresponding
module, for use in tests.
"""
