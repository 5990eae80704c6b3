"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The queries run the operators, jobs and streams on the tables in :mod:`flagfall.sources.tables`. Any output is
written to the shared scratch directory, which is cleared on exit; to persist outputs, call the job directly
or use the CLI.

Each module's companion ``<module>_sql`` holds equivalent DuckDB reference SQL, and the tests compare the results.
"""
