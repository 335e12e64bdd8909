"""commitlens: preconfirmation analytics on Spark.

Ingests decoded commit-chain events into append-only Parquet tables, backfills
the L1 transactions they mention, joins each commitment's stages into one view
with time-decayed bid values and decoded builder tags, and reports on it.
Every job is a DataFrame plan, so it runs unchanged on a laptop or a cluster.
"""

__all__ = ["session", "schemas"]
