"""ledgerline: a retail-banking data pipeline built on Spark DataFrames.

Changed rows of the customer, account and transaction tables are landed as
Parquet, refined into append-only bronze tables, merged into type-2
dimensions and one fact table, and summarised into dated marts.  A JSON
transaction event stream is validated, windowed and deduplicated with
Structured Streaming before it joins the batch data.

Subpackages:

* ``sources``   - reading source tables, incremental change scans, landing I/O
* ``functions`` - column expressions (money text, UTC dates, keys, JSON checks)
* ``operators`` - generic DataFrame operators (latest row per key, per-load
  states, type-2 history, upsert, as-of join, quality rules)
* ``plans``     - the banking jobs built from those operators
* ``streaming`` - the event-stream ingest
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
