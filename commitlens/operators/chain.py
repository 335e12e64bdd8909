"""Commit-chain transactions: event enrichment and sender costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions import timecols
from commitlens.sources import logs
from commitlens.sources import tables as store


def enrich_events(events: dict[str, DataFrame], chain_transactions: DataFrame) -> DataFrame:
    """Each log with the commit-chain transaction and block fields that emitted it."""
    tagged = store.union_all(
        logs.distinct_logs(df, ["block_number", "timestamp"]).select(F.lit(name).alias("event_type"), "*")
        for name, df in events.items()
    )
    txs = chain_transactions.select(
        F.col("hash").alias("transaction_hash"),
        F.col("from").alias("tx_from"),
        F.col("to").alias("tx_to"),
        F.col("nonce").alias("tx_nonce"),
        F.col("gas_used").alias("tx_gas_used"),
        F.col("effective_gas_price").alias("tx_effective_gas_price"),
        "block_hash",
    )
    return tagged.join(txs, "transaction_hash", "left").select(
        "event_type", "transaction_hash", "log_index", "block_number", "timestamp",
        "tx_from", "tx_to", "tx_nonce", "tx_gas_used", "tx_effective_gas_price", "block_hash",
    )


def provider_chain_costs(chain_transactions: DataFrame) -> DataFrame:
    """Per sender and UTC day on the commit chain: transactions, gas and exact fees in wei."""
    fee = F.col("gas_used").cast("decimal(38,0)") * F.col("effective_gas_price").cast("decimal(38,0)")
    return chain_transactions.groupBy("from", timecols.day_of_millis("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("txs"),
        F.sum("gas_used").alias("gas_used"),
        F.sum(fee).cast("decimal(38,0)").alias("fee_wei"),
    )
