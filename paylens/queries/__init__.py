"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a full job write its tables to a new directory under ``spark.checkpoint.dir``; call the job in
``paylens.plans`` or ``paylens.streaming`` to choose the output path. Each module has a matching ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as a reference.
"""
