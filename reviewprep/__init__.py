"""reviewprep: turn raw product reviews and product metadata into tables ready for
analytics and machine learning, with every step a Spark DataFrame operator.

Subpackages:

* ``functions`` – Column -> Column helpers (text cleaning, price parsing, times, vectors).
* ``sources``   – readers for the raw tables, JSON Lines files and raw dump lines.
* ``operators`` – DataFrame -> DataFrame steps: merge, prepare, clean, encode, split, keys,
  parts and embeddings.
* ``sinks``     – writers for merged JSON, cleaned Parquet, keyed serving tables and JDBC.
* ``plans``     – whole jobs (merge, transform, load, reports) and named queries over a folder
  of tables.
* ``streaming`` – the incremental job that processes review part files as they arrive.

Nothing runs at import; every function uses the caller's SparkSession.
"""

__version__ = "0.1.0"
