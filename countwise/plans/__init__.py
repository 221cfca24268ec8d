"""Ready-made queries over a folder of Parquet tables.

Every query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (one ``<name>.parquet`` per table) and
returns its result lazily.  Queries that run a stream execute it to the end of
the available input first and return the stream's final output.
"""
