"""Named jobs over the project's tables, and reference SQL for them.

Every job takes ``(spark, tables_dir, ...)``: ``tables_dir`` is the folder
holding the tables as ``<name>.parquet``. Jobs return DataFrames; jobs that
run a stream or write a table do so under the session's checkpoint folder
and return a read of what they wrote.
"""
