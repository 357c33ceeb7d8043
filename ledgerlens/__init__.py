"""Anti-money-laundering analytics over ledgers of bank transfers, built on Spark.

Every operator is a plain function from DataFrames to a DataFrame, expressed with
built-in Spark SQL expressions so that Catalyst can push filters into the scan,
prune columns and aggregate partially before each shuffle.

Subpackages:

* ``functions``: shared column expressions (flag tests, exact rates, risk score).
* ``sources``: reading the typed ledger and turning delivered CSV lines into it.
* ``operators``: summary tables, KPIs, typologies, investigations, data quality,
  graph analyses and models.
* ``plans``: multi-step jobs that store, merge and export tables.
* ``streaming``: Structured Streaming versions of ingest, alerts and summaries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
