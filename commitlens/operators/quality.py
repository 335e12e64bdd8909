"""Data-quality reports over the landed and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlens import schemas
from commitlens.functions import timecols
from commitlens.operators import inventory
from commitlens.sources import logs
from commitlens.sources import tables as store

QUANTILE_ACCURACY = 10_000




def _tagged(tables: dict[str, DataFrame], build) -> DataFrame:
    """Apply ``build`` to each table and union the results with an event_type column."""
    return store.union_all(
        [build(df).select(F.lit(name).alias("event_type"), "*") for name, df in tables.items()]
    )


# --- row contract --------------------------------------------------------------

def violations_column(columns=None):
    """Names of the required view columns that are null, in view order."""
    required = [c for c in (columns or schemas.VIEW_COLUMNS) if c not in schemas.VIEW_NULLABLE]
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))


def with_violations(view: DataFrame) -> DataFrame:
    return view.withColumn("violations", violations_column())


def contract_violations(view: DataFrame) -> DataFrame:
    """View rows that break the row contract, with the names of their null columns."""
    checked = with_violations(view)
    return checked.where(F.size("violations") > 0).select("commitmentIndex", "bidHash", "violations")


# --- hex formats -------------------------------------------------------------

HASH_FORM = r"^0x[0-9a-f]{64}\z"
ADDRESS_FORM = r"^0x[0-9a-f]{40}\z"
SIGNATURE_FORM = r"^0x[0-9a-f]{130}\z"
BARE_HASH_FORM = r"^[0-9a-f]{64}\z"
EXTRA_DATA_FORM = r"^0x([0-9a-fA-F]{2}){0,32}\z"

# The expected form of every hex column.
HEX_FORMS = {
    "commitmentIndex": HASH_FORM,
    "commitmentDigest": HASH_FORM,
    "bidHash": HASH_FORM,
    "sharedSecretKey": HASH_FORM,
    "transaction_hash": HASH_FORM,
    "hash": HASH_FORM,
    "block_hash": HASH_FORM,
    "parent_beacon_block_root": HASH_FORM,
    "committer": ADDRESS_FORM,
    "bidder": ADDRESS_FORM,
    "winner": ADDRESS_FORM,
    "to": ADDRESS_FORM,
    "from": ADDRESS_FORM,
    "commitmentSignature": SIGNATURE_FORM,
    "bidSignature": SIGNATURE_FORM,
    "txnHash": BARE_HASH_FORM,
    "extra_data": EXTRA_DATA_FORM,
}


def _bad(column: str):
    return F.col(column).isNotNull() & ~F.col(column).rlike(HEX_FORMS[column])


def hex_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c in HEX_FORMS]


def hex_check(tables: dict[str, DataFrame], quarantine_path: str) -> DataFrame:
    """Quarantine malformed hex values and count them, evaluating each pattern once.

    The offending rows are written first; bad counts per column are then read
    from that (small) quarantine table, and non-null counts from one scan per
    table with no pattern matching.
    """
    write_hex_offenders(tables, quarantine_path)
    spark = next(iter(tables.values())).sparkSession
    bad = (
        spark.read.parquet(quarantine_path)
        .select("table_name", F.explode("failing_columns").alias("column_name"))
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("bad_count"))
    )
    parts = [inventory.non_null_counts(name, df, cols) for name, df in tables.items() if (cols := hex_columns(df))]
    checked = store.union_all(parts).withColumnRenamed("non_null_count", "checked")
    return checked.join(bad, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "checked", F.coalesce("bad_count", F.lit(0)).cast("long").alias("bad_count")
    )


def hex_format_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and hex column: non-null values checked and values of the wrong form.

    One aggregate pass per table computes every column's counts; the result is
    unpivoted to one row per column.
    """
    parts = []
    for name, df in tables.items():
        cols = hex_columns(df)
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.count(c).alias(f"c{i}"), F.count_if(_bad(c)).alias(f"b{i}")]
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("checked"), F.col(f"b{i}").alias("bad_count"))
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("_r")
        )
        parts.append(stacked.select(F.lit(name).alias("table_name"), "_r.*"))
    return store.union_all(parts)


def hex_offenders(df: DataFrame) -> DataFrame:
    """Rows of one table with at least one badly formed hex value, and which columns."""
    cols = hex_columns(df)
    failing = F.array_compact(F.array(*[F.when(_bad(c), F.lit(c)) for c in cols]))
    return df.withColumn("failing_columns", failing).where(F.size("failing_columns") > 0)


# --- landing behaviour --------------------------------------------------------

def duplicate_landings(events: dict[str, DataFrame]) -> DataFrame:
    """Logs that landed more than once, with copy counts and first and last landing."""
    def build(df):
        return (
            df.groupBy(*logs.LOG_KEY)
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.min("landed_at").alias("first_landed_at"),
                F.max("landed_at").alias("last_landed_at"),
            )
            .where(F.col("copies") > 1)
        )

    return _tagged(events, build)


# Landing instants are grouped into buckets of this many microseconds (one
# minute) to compute running maxima without ordering a whole table in one task.
LANDING_BUCKET_US = 60_000_000


def late_landings(events: dict[str, DataFrame]) -> DataFrame:
    """Logs that first landed after a log of a later block had already landed.

    For each table, the largest block number landed strictly before each
    landing instant is a running maximum over landing time. It is computed in
    two levels: maxima per one-minute bucket with a running maximum over the
    (small) bucket series, and a running maximum inside each bucket. Neither
    level puts a whole table in one task.
    """
    def build(df):
        firsts = logs.earliest_copies(df, ["block_number"]).withColumnRenamed("landed_at", "first_landed_at")
        at = df.select(F.unix_micros("landed_at").alias("t"), "block_number")
        instants = at.groupBy("t").agg(F.max("block_number").alias("m")).withColumn(
            "b", F.floor(F.col("t") / F.lit(LANDING_BUCKET_US))
        )
        buckets = instants.groupBy("b").agg(F.max("m").alias("bm"))
        before_bucket = buckets.withColumn(
            "prior", F.max("bm").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1))
        ).select("b", "prior")
        in_bucket = instants.withColumn(
            "inside", F.max("m").over(Window.partitionBy("b").orderBy("t").rangeBetween(Window.unboundedPreceding, -1))
        )
        max_before = in_bucket.join(before_bucket, "b").select(
            "t", F.greatest("prior", "inside").alias("max_block_before")
        )
        joined = firsts.withColumn("t", F.unix_micros("first_landed_at")).join(max_before, "t")
        return joined.where(F.col("max_block_before") > F.col("block_number")).select(
            *logs.LOG_KEY, "block_number", "first_landed_at", "max_block_before"
        )

    return _tagged(events, build)


def ingest_lag_quantiles(events: dict[str, DataFrame], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per event type and UTC day: logs, approximate p50 and p99 landing lag, exact max."""
    def build(df):
        firsts = logs.earliest_copies(df, ["timestamp"]).withColumnRenamed("landed_at", "f")
        lag = (F.unix_millis("f") - F.col("timestamp")).alias("lag_ms")
        rows = firsts.select(timecols.day_of_millis("timestamp").alias("day"), lag)
        q = F.percentile_approx(F.col("lag_ms").cast("double"), [0.5, 0.99], accuracy)
        return rows.groupBy("day").agg(
            F.count(F.lit(1)).alias("logs"), q.alias("_q"), F.max("lag_ms").alias("max_lag_ms")
        ).select(
            "day", "logs", F.col("_q")[0].alias("lag_p50_ms"), F.col("_q")[1].alias("lag_p99_ms"), "max_lag_ms"
        )

    return _tagged(events, build)


# --- lifecycle ------------------------------------------------------------------

def stage_presence(unopened: DataFrame, opened: DataFrame, processed: DataFrame) -> DataFrame:
    """Per commitmentIndex seen in any stage: which stages hold it (one shuffle)."""
    marks = store.union_all(
        [
            df.select("commitmentIndex", F.lit(i).alias("stage"))
            for i, df in enumerate([unopened, opened, processed])
        ]
    )
    return marks.groupBy("commitmentIndex").agg(
        *[F.max(F.col("stage") == i).alias(name) for i, name in enumerate(["has_unopened", "has_opened", "has_processed"])]
    )


def orphan_stages(unopened: DataFrame, opened: DataFrame, processed: DataFrame) -> DataFrame:
    """Commitments present in at least one stage and missing from another."""
    presence = stage_presence(unopened, opened, processed)
    return presence.where(~(F.col("has_unopened") & F.col("has_opened") & F.col("has_processed")))


def commitment_funnel(unopened: DataFrame, opened: DataFrame, processed: DataFrame, view: DataFrame) -> DataFrame:
    """Daily funnel, by the UTC day of each commitment's earliest unopened log."""
    nul_l, nul_b = F.lit(None).cast("long"), F.lit(None).cast("boolean")
    marks = store.union_all(
        [
            unopened.select("commitmentIndex", F.col("timestamp").alias("t"), nul_b.alias("o"), nul_b.alias("s"), nul_b.alias("v")),
            opened.select("commitmentIndex", nul_l.alias("t"), F.lit(True).alias("o"), nul_b.alias("s"), nul_b.alias("v")),
            processed.select("commitmentIndex", nul_l.alias("t"), nul_b.alias("o"), F.col("isSlash").alias("s"), nul_b.alias("v")),
            view.select("commitmentIndex", nul_l.alias("t"), nul_b.alias("o"), nul_b.alias("s"), F.lit(True).alias("v")),
        ]
    )
    per = marks.groupBy("commitmentIndex").agg(
        F.min("t").alias("t"),
        F.coalesce(F.max("o"), F.lit(False)).alias("o"),
        F.max(F.col("s").isNotNull()).alias("p"),
        F.coalesce(F.max("s"), F.lit(False)).alias("s"),
        F.coalesce(F.max("v"), F.lit(False)).alias("v"),
    ).where(F.col("t").isNotNull())
    opened_c = F.col("o")
    processed_c = opened_c & F.col("p")
    return per.groupBy(timecols.day_of_millis("t").alias("day")).agg(
        F.count(F.lit(1)).alias("unopened"),
        F.count_if(opened_c).alias("opened"),
        F.count_if(processed_c).alias("processed"),
        F.count_if(processed_c & F.col("s")).alias("slashed"),
        F.count_if(F.col("v")).alias("in_view"),
    )


# --- quarantine writers ----------------------------------------------------------

def split_by_contract(view: DataFrame, valid_path: str, quarantine_path: str) -> tuple[int, int]:
    """Write passing view rows and breaking rows (with ``violations``); returns both counts.

    The checked view is checkpointed once, so the two writes do not rebuild it.
    """
    checked = with_violations(view).checkpoint()
    valid = checked.where(F.size("violations") == 0).drop("violations")
    rejected = checked.where(F.size("violations") > 0)
    valid.write.mode("errorifexists").parquet(valid_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    spark = view.sparkSession
    return spark.read.parquet(valid_path).count(), spark.read.parquet(quarantine_path).count()


def write_hex_offenders(tables: dict[str, DataFrame], path: str) -> str:
    """Write every table's rows with badly formed hex values to one quarantine table.

    Columns: table_name, failing_columns, and the offending row as JSON text, so
    rows of differently shaped tables share one table and one write job.
    """
    parts = [
        hex_offenders(df).select(
            F.lit(name).alias("table_name"),
            "failing_columns",
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
        )
        for name, df in tables.items()
        if hex_columns(df)
    ]
    store.union_all(parts).write.mode("errorifexists").parquet(path)
    return path
