"""Predefined jobs that run on a fleet's input directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write data use a new subdirectory of the shared directory. To persist a store across runs, use the job's
underlying class with your own directory. The ``*_sql`` modules contain equivalent DuckDB queries, which the tests
use as reference implementations.
"""
