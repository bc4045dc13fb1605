"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables described in ``sources.inputs``. Queries that run a job write to
a new directory under ``spark.checkpoint.dir`` and return the output read back from there. To set
the output directories, call the job in ``plans`` or ``streaming`` directly.

Each module has a matching ``<module>_sql`` with equivalent DuckDB SQL used by the tests.
"""
