"""Batch and streaming analytics over text logs, link graphs, Q&A posts and taxi trips.

The package is organised as Spark users compose work:

* ``functions`` -- Column expressions (tokenising, date parsing, report formatting).
* ``operators`` -- generic DataFrame operators (top-n, ranking, conditional means).
* ``sources`` -- table readers, text report writers and the scratch-folder policy.
* ``plans`` -- the analyses, each a DataFrame -> DataFrame function.
* ``streaming`` -- incremental versions of the analyses on Structured Streaming.
* ``jobs`` -- runnable jobs taking ``(spark, data_dir)`` that read the Parquet tables,
  run an analysis, write its report and return the result DataFrame.
"""

__version__ = "0.1.0"
