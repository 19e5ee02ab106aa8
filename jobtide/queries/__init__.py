"""Predefined queries that take a SparkSession and a folder of input tables and return a DataFrame.

Queries never write to the input folder. A query whose job writes output gives that job a new
folder under spark.checkpoint.dir and returns the results read back from there.

A module's companion `<module>_sql.py` defines the equivalent DuckDB SQL for the tests.
"""
