"""End-to-end jobs with the signature ``job(spark, data_dir, **options) -> DataFrame``.

``data_dir`` contains the input tables (see ``sources.dataset``). Jobs that write output accept
``out``, which defaults to a new directory under ``spark.checkpoint.dir``. Streaming jobs process
all available input and then return their state.

Most modules have a companion ``_sql`` module with a reference implementation in plain DuckDB SQL.
The tests compare the results of the two.
"""
