"""Predefined queries over a data directory, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A data directory holds the tables of ``turnwise.sources.tables`` as ``{name}.parquet``. The queries use the
default settings and write any output to a new directory under ``spark.checkpoint.dir``. For custom
settings or output paths, call the job in ``turnwise.jobs`` or ``turnwise.streaming`` directly.

The ``*_SQL`` constants at the end of each module are reference implementations in DuckDB SQL and are not
designed to scale. The tests compare the query results against them.
"""
