"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries never write to their data directory. A query that runs a job uses a working copy in the
shared directory and reads its result from there. The `sql` package contains equivalent DuckDB SQL,
which the tests use as an independent reference implementation.
"""
