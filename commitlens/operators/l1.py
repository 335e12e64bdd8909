"""L1 reports: builder graffiti, preconfirmed transactions, fees and consistency.

An L1 transaction is *preconfirmed* when its hash equals some opened log's
``txnHash`` in lookup form (lower case, ``0x`` added when missing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens import schemas
from commitlens.functions import hexcodec, timecols
from commitlens.sources import logs
from commitlens.sources import tables as store


def preconf_hashes(opened: DataFrame) -> DataFrame:
    """Distinct L1 hashes wanted by opened logs, in lookup form; column ``hash``."""
    return opened.select(hexcodec.lookup_form("txnHash").alias("hash")).distinct()


def mark_preconfirmed(l1_chain: DataFrame, opened: DataFrame) -> DataFrame:
    """L1 rows with a boolean ``is_preconf``; the hash set has one row per hash."""
    wanted = preconf_hashes(opened).withColumn("is_preconf", F.lit(True))
    return l1_chain.join(wanted, "hash", "left").withColumn(
        "is_preconf", F.coalesce(F.col("is_preconf"), F.lit(False))
    )


def graffiti_decode(l1_chain: DataFrame) -> DataFrame:
    """Each distinct non-null extra_data with its decoded builder graffiti."""
    values = l1_chain.where(F.col("extra_data").isNotNull()).select("extra_data").distinct()
    return values.withColumn("builder_graffiti", hexcodec.graffiti("extra_data"))


def builder_share(l1_chain: DataFrame, opened: DataFrame) -> DataFrame:
    """Per decoded graffiti: blocks built, transactions and preconfirmed ones."""
    marked = mark_preconfirmed(l1_chain.select("hash", "block_number", "extra_data"), opened)
    return marked.groupBy(hexcodec.graffiti("extra_data").alias("builder_graffiti")).agg(
        F.count_distinct("block_number").alias("blocks"),
        F.count(F.lit(1)).alias("txs"),
        F.count_if("is_preconf").alias("preconf_txs"),
    )


def builder_provider_matrix(view: DataFrame) -> DataFrame:
    """View rows and bid value per builder graffiti and provider."""
    return view.groupBy("builder_graffiti", "committer").agg(
        F.count(F.lit(1)).alias("commitments"),
        F.coalesce(F.sum("bid_eth"), F.lit(0.0)).alias("total_bid_eth"),
    )


def block_preconf_density(l1_chain: DataFrame, opened: DataFrame) -> DataFrame:
    """Per L1 block holding preconfirmed transactions: counts, providers and gas share."""
    marked = mark_preconfirmed(l1_chain.select("hash", "block_number", "gas_used", "gas_used_block"), opened)
    blocks = marked.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("txs"),
        F.count_if("is_preconf").alias("preconf_txs"),
        F.coalesce(F.sum(F.when(F.col("is_preconf"), F.col("gas_used"))), F.lit(0)).cast("long").alias("preconf_gas"),
        F.max("gas_used_block").alias("gas_used_block"),
    ).where(F.col("preconf_txs") > 0)
    committers = opened.select(hexcodec.lookup_form("txnHash").alias("hash"), "committer").distinct()
    providers = (
        l1_chain.select("hash", "block_number")
        .join(committers, "hash")
        .groupBy("block_number")
        .agg(F.count_distinct("committer").alias("providers"))
    )
    return blocks.join(providers, "block_number").select(
        "block_number", "txs", "preconf_txs", "providers", "preconf_gas", "gas_used_block"
    )


def preconf_fee_premium(l1_chain: DataFrame, opened: DataFrame) -> DataFrame:
    """Daily mean priority fee of preconfirmed versus other type-2+ L1 transactions."""
    typed = l1_chain.where(F.col("type") >= 2).select(
        "hash", "timestamp", (F.col("effective_gas_price") - F.col("base_fee_per_gas")).alias("tip")
    )
    marked = mark_preconfirmed(typed, opened)
    pre = F.col("is_preconf")
    return marked.groupBy(timecols.day_of_seconds("timestamp").alias("day")).agg(
        F.count_if(pre).alias("preconf_txs"),
        F.count_if(~pre).alias("other_txs"),
        F.avg(F.when(pre, F.col("tip"))).alias("preconf_avg_tip"),
        F.avg(F.when(~pre, F.col("tip"))).alias("other_avg_tip"),
    )


def missed_inclusions(opened: DataFrame, processed: DataFrame, l1_chain: DataFrame) -> DataFrame:
    """Opened logs whose transaction never appears on L1, with the slash outcome."""
    opened_logs = logs.distinct_logs(opened, ["commitmentIndex", "bidder", "committer", "blockNumber", "txnHash"])
    missing = opened_logs.withColumn("hash", hexcodec.lookup_form("txnHash")).join(
        l1_chain.select("hash"), "hash", "left_anti"
    )
    outcome = processed.groupBy("commitmentIndex").agg(F.max("isSlash").alias("slashed"))
    return missing.join(outcome, "commitmentIndex", "left").select(
        "transaction_hash", "log_index", "commitmentIndex", "bidder", "committer", "blockNumber", "slashed"
    )


def txn_hash_match(opened: DataFrame, l1_chain: DataFrame) -> DataFrame:
    """Per stored txnHash text: which hash forms find an L1 transaction.

    The three forms are exploded into rows and matched in one join against the
    L1 hash set, then folded back per txnHash.
    """
    per_txn = opened.groupBy("txnHash").agg(F.count_distinct("commitmentIndex").alias("commitments"))
    forms = per_txn.withColumns(
        {
            "prefixed": hexcodec.always_prefixed("txnHash"),
            "normalized": hexcodec.with_prefix("txnHash"),
        }
    ).withColumn("lowered", F.lower("normalized"))
    exploded = forms.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit("prefixed").alias("form"), F.col("prefixed").alias("hash")),
                F.struct(F.lit("normalized").alias("form"), F.col("normalized").alias("hash")),
                F.struct(F.lit("lowered").alias("form"), F.col("lowered").alias("hash")),
            )
        ).alias("_f"),
    ).select("*", F.col("_f.form").alias("form"), F.col("_f.hash").alias("hash")).drop("_f")
    hashes = l1_chain.select("hash").distinct().withColumn("_hit", F.lit(True))
    matched = exploded.join(hashes, "hash", "left")

    def hit(form):
        return F.coalesce(F.max(F.when(F.col("form") == form, F.col("_hit"))), F.lit(False))

    return matched.groupBy("txnHash", "prefixed", "normalized", "lowered", "commitments").agg(
        hit("prefixed").alias("in_chain_prefixed"),
        hit("normalized").alias("in_chain_normalized"),
        hit("lowered").alias("in_chain_lowered"),
    ).select(
        "txnHash", "prefixed", "normalized", "lowered",
        "in_chain_prefixed", "in_chain_normalized", "in_chain_lowered", "commitments",
    )


def l1_block_consistency(*l1_tables: DataFrame) -> DataFrame:
    """L1 blocks whose rows disagree on block-level fields across the given tables."""
    cols = ["block_number", *schemas.L1_BLOCK_FIELDS]
    rows = store.union_all(t.select(*cols) for t in l1_tables)
    variants = rows.distinct().groupBy("block_number").agg(F.count(F.lit(1)).alias("variants"))
    return variants.where(F.col("variants") > 1)


def builder_inclusion_timeliness(l1_chain: DataFrame, opened: DataFrame) -> DataFrame:
    """Per builder graffiti: opened logs whose transaction the builder included
    in the requested block, later, or earlier.

    Each opened log counts once, against the L1 row of its transaction's hash
    in lookup form; logs whose transaction never appears are not counted.
    """
    opened_logs = logs.distinct_logs(opened, ["txnHash", "blockNumber"]).select(
        hexcodec.lookup_form("txnHash").alias("hash"), "blockNumber"
    )
    included = opened_logs.join(l1_chain.select("hash", "block_number", "extra_data"), "hash")
    delay = F.col("block_number") - F.col("blockNumber")
    return included.groupBy(hexcodec.graffiti("extra_data").alias("builder_graffiti")).agg(
        F.count(F.lit(1)).alias("preconf_logs"),
        F.count_if(delay == 0).alias("on_time"),
        F.count_if(delay > 0).alias("late"),
        F.count_if(delay < 0).alias("early"),
    )
