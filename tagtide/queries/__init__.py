"""Predefined queries over a data directory. Every public function takes ``(spark, data_dir)``.

A data directory contains the tables in :data:`tagtide.sources.tables.TABLE_SCHEMAS`. Queries that run a job write
its output to the shared scratch directory; call the job directly to choose the output path.

Queries that can be expressed in plain SQL have a matching ``<NAME>_SQL`` constant in the DuckDB
dialect. The library never executes it: it is an independent reference implementation for the tests.
"""
