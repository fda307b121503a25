"""Batch jobs.

Every job is a function that takes `(spark, source_dir, warehouse_dir=None)` and returns a DataFrame. Each
package's `sql` module defines reference queries in plain DuckDB SQL, which the tests compare the job
results against.
"""
