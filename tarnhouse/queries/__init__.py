"""Query entry points. Each takes a SparkSession and the raw table directory, and returns a DataFrame.

Queries that write tables or files also accept a ``lake_root``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
