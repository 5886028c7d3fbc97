"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the jobs in
``spindlewatch.plans`` to choose the output path. The ``*_sql`` modules define equivalent queries in plain
DuckDB SQL, which the tests use as reference implementations.
"""
