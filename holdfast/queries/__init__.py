"""Built-in queries: each takes a session and a folder of standard tables and returns a DataFrame.

Queries that run a full job write to a new scratch path on the cluster's shared storage and never
modify the input folder. Each module has a matching `_sql` module with equivalent DuckDB SQL, which
the tests use as the reference implementation.
"""
