"""finspark: Spark-native credit, market, filings and chat-event analytics.

Subpackages:

* ``sources``   -- declared schemas, readers and writers for the raw tables.
* ``functions`` -- ``Column`` helpers (cleaning, dates, codes, text).
* ``operators`` -- reusable DataFrame operators (binning, WOE, ranking
  statistics, trade matching, keyed appends, ...).
* ``plans``     -- the named jobs, one module per domain; every job is a
  function of ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the chat-event jobs.
"""

__version__ = "0.1.0"
