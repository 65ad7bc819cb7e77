"""The jobs, each composed from operators and run as a function of (spark, data folder);
the ``*_duckdb`` modules state the results of the jobs in DuckDB SQL for testing."""
