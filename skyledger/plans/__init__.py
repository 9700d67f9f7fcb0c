"""Predefined queries over a network's table directory: ``query(spark, folder) -> DataFrame``.

Queries that run a job write to new scratch paths in the shared directory and return the job's
output. To write to your own tables, call the job in ``skyledger.jobs`` or ``skyledger.streaming``.
The ``sql`` directory contains independent reference implementations in DuckDB SQL.
"""
