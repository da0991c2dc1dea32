"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables named in :data:`barolake.schemas.TABLE_SCHEMAS`. Queries that
run a write job use a new directory under ``spark.checkpoint.dir`` and read the output back.
Each module has a matching ``<module>_sql`` with equivalent DuckDB SQL for the tests.
"""
