"""Runnable jobs: each takes ``(spark, data_dir)``, reads the tables it needs from
``{data_dir}/{table}.parquet``, runs one analysis, writes what the job must write below the
session's checkpoint folder and returns the result DataFrame."""
