"""Jobs over the service's tables.

Every function here takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``), composes the operators and returns the job's
result as a DataFrame. Jobs that write tables or run streams place their
outputs under ``spark.checkpoint.dir`` and return what they wrote, read back.

Some jobs carry DuckDB SQL (a module constant ending in ``_SQL``) that states
the same result over the tables registered as views under their names; the
tests compare the two.
"""
