"""Batch jobs, with one package per domain.

Each job takes a SparkSession and `source`, the directory containing its input tables. Jobs that
write data also take `output`, which defaults to a temporary directory scoped to the session. Each
package's `sql` module defines the expected results in DuckDB SQL for the tests.
"""
