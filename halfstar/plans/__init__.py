"""Predefined jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Each job module has a companion ``<module>_sql`` module that defines the expected results as plain DuckDB SQL, in
constants named after the jobs. The tests compare the two; the jobs never run this SQL.
"""
