"""Daily card-transaction warehouse and fraud report on Apache Spark.

The package loads the bank's client, account and card extracts and three daily
feeds (transactions, passport blacklist, terminal snapshots), keeps terminal
history as a type-2 slowly changing dimension, and reports four kinds of
suspicious activity per business day.

Layout:

* ``functions``  -- column expressions (parsing, naming, time arithmetic).
* ``sources``    -- readers of the input tables and of raw feed files.
* ``operators``  -- DataFrame-to-DataFrame building blocks (rules, history,
  audits, activity summaries).
* ``plans``      -- jobs that take a folder of input tables (and, where they
  store results, a warehouse folder) and return DataFrames.
* ``streaming``  -- incremental ingestion and detection on arriving files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
