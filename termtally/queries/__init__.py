"""Built-in jobs and reports over a directory of the standard tables. Each takes ``(spark, data_dir)``.

Any output is written to a new directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module
that defines its exact expected results in plain DuckDB SQL, which the tests use as a reference.
"""
