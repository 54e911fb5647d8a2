"""Predefined queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A query that needs stored layers builds them in a temporary lake with the production jobs, and reads its
result from the stored data. Most queries have a companion ``.sql`` file that computes the same result in
plain DuckDB SQL over the input tables. The tests compare the two results.
"""
