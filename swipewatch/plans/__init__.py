"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take ``root``, the warehouse directory. If it is omitted, they use a
new warehouse under ``spark.checkpoint.dir``.

The accompanying ``*_sql`` modules contain reference implementations in plain DuckDB SQL. They are
slow but easy to review, and the tests compare job output against them.
"""
