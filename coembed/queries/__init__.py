"""Predefined jobs that run on a data directory; ``coembed.sources.tables`` lists its tables.

Each is a function ``(spark, data_dir) -> DataFrame``. Jobs that write files also take an ``output``
directory. If it is omitted, they use a new directory under ``spark.checkpoint.dir`` and log its path.

The ``*_sql`` modules contain the DuckDB reference queries that the tests compare against.
"""
