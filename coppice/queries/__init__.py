"""Predefined Spark jobs that run on the service's tables.

Every public function takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per table, and
returns a DataFrame. Jobs that also write tables or files take an optional ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB queries for the tests.
"""
