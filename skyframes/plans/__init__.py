"""Queries and jobs over the stored tables: each takes ``(spark, root, ...)``.

``root`` is the folder holding the tables as ``<name>.parquet``. Functions return
DataFrames; jobs that write files take an output folder and write only when
one is given.
"""
