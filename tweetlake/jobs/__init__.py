"""Ready-made jobs over a folder of archive tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (one Parquet file or folder per table) and returns the result
DataFrame with the documented default parameters.  Jobs with a ``*_SQL``
constant beside them state the same result in portable SQL, which the tests
run on DuckDB over the same tables.
"""
