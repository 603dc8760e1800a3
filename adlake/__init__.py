"""adlake: turns raw banner-advertising exports into clean, typed analytics tables on Spark.

Subpackages:

* ``functions`` -- column-level parsers and helpers (timestamps, click flags, money, dates,
  action lists, header names).
* ``sources`` -- readers and writers: raw exports, delimited text, catalog tables, JDBC.
* ``operators`` -- reusable DataFrame operators: key filters, best-row-per-key, campaign metrics,
  table contracts, as-of join, ordered scans, sketches.
* ``plans`` -- the six table loads, the full refresh, incremental merges and the reports built on them.
* ``streaming`` -- Structured Streaming versions of the loads and counters.
* ``jobs`` -- one function per named job, each taking ``(spark, root)`` where ``root`` is the
  folder holding the raw exports as Parquet tables.
"""

__version__ = "0.1.0"
