"""Runnable jobs: each reads the tables of a data folder and returns a DataFrame.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table.  Jobs that write (reports, exports, tables)
write under the session's shared checkpoint folder and return what they wrote.
"""
