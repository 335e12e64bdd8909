"""Runnable jobs: each takes a session and the folder holding the stored tables.

Every function here reads the tables it needs from ``base_dir`` and returns
the lazily planned result. Only bounded values reach the driver: a total
match count, a cursor, a denominator, or a default parameter picked from a
small aggregate (the busiest bidders, the latest log time).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens import schemas, session
from commitlens.functions import hexcodec
from commitlens.operators import (
    announcements,
    backfill,
    bidders,
    bids,
    by_commitment,
    chain,
    hash_search,
    ingest,
    inventory,
    l1,
    listing,
    providers,
    quality,
    reorgs,
    risk,
    rollup,
    summaries,
    trends,
    upkeep,
)
from commitlens.plans import view
from commitlens.sources import logs, versions
from commitlens.sources import tables as store

LOG = logging.getLogger(__name__)

OPENED = "openedcommitmentstored"
PROCESSED = "commitmentprocessed"
UNOPENED = "unopenedcommitmentstored"


def _tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    session.configure(spark)
    return store.read_tables(spark, base_dir, names)


def _view(spark: SparkSession, base_dir: str, normalize_hash: bool = False, where=None) -> DataFrame:
    """The view; ``where`` maps a stage table to a predicate applied before de-duplication.

    Lookups use it so that their predicate reaches the Parquet scan: copies of
    a log agree on the columns these predicates test, and the same predicate
    is applied to the view's rows again afterwards.
    """
    tables = _tables(spark, base_dir, [*schemas.STAGE_TABLES, "l1_transactions"])
    for name, predicate in (where or {}).items():
        tables[name] = tables[name].where(predicate)
    return view.view_from_tables(tables, normalize_hash=normalize_hash)


def _listing_view(spark, base_dir, hash=None, block_number_l1=None) -> DataFrame:
    """The view narrowed to rows that can pass the listing filters (applied again by the listing)."""
    tables = _tables(spark, base_dir, [*schemas.STAGE_TABLES, "l1_transactions"])
    opened, stored = tables[OPENED], tables["l1_transactions"]
    if hash:
        opened = opened.where(F.col("bidHash") == F.lit(hash))
    if block_number_l1 is not None:
        in_block = stored.where(F.col("block_number") == F.lit(int(block_number_l1))).select("hash")
        opened = opened.join(in_block, hexcodec.always_prefixed(opened["txnHash"]) == in_block["hash"], "left_semi")
    if hash or block_number_l1 is not None:
        tables = view.narrow_to_opened(tables, opened)
    return view.view_from_tables(tables)


def _opened(spark, base_dir) -> DataFrame:
    return _tables(spark, base_dir, [OPENED])[OPENED]


def _events(spark, base_dir) -> dict[str, DataFrame]:
    return _tables(spark, base_dir, schemas.EVENT_TABLES)


# --- stored indexes and summaries ---------------------------------------------------

def announcement_at_opening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per opened commitment the L1 block announcement in force at that moment, and its winner."""
    tables = _tables(spark, base_dir, [OPENED, "newl1block"])
    return announcements.announcement_at_opening(tables[OPENED], tables["newl1block"])


def reorged_commitments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commitments whose transaction was in a discarded L1 block, and whether that decided if it was on time."""
    tables = _tables(spark, base_dir, [OPENED, PROCESSED, "l1_landings"])
    return reorgs.reorged_commitments(tables[OPENED], tables[PROCESSED], tables["l1_landings"])


def slash_risk(spark: SparkSession, base_dir: str, since: dt.datetime = dt.datetime(2026, 2, 22, tzinfo=dt.timezone.utc)) -> DataFrame:
    """How likely each commitment opened from ``since`` on is to be slashed, learned from earlier outcomes."""
    tables = _tables(spark, base_dir, [OPENED, PROCESSED, "l1_chain_txs"])
    return risk.slash_risk(*tables.values(), since, session.new_run_dir(spark, "slash_model"))


def hash_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every hash of the stored tables occurs, from an index written to a new folder."""
    stored = versions.VersionedStore(spark, session.new_run_dir(spark, "hash_index"))
    names = [*schemas.EVENT_TABLES, "l1_transactions", "chain_transactions"]
    hash_search.add_rows(stored, _tables(spark, base_dir, names))
    return hash_search.read_index(stored)


def rolling_bid_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active bidders and typical bids over trailing days, from daily summaries written to a new folder."""
    stored = versions.VersionedStore(spark, session.new_run_dir(spark, "bid_summaries"))
    summaries.add_logs(stored, logs.distinct_logs(_opened(spark, base_dir), ["timestamp", "bidder", "bid"]))
    return summaries.rolling(stored)


def commitment_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stages' logs per commitment, from stage tables written by commitment to a new folder."""
    path = session.new_run_dir(spark, "commitment_store")
    by_commitment.add_logs(spark, path, _tables(spark, base_dir, schemas.STAGE_TABLES))
    return by_commitment.stored_commitments(spark, path)


# --- the view and its lookups -----------------------------------------------------

def commitments_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 37-column commitments view over the stored tables."""
    return _view(spark, base_dir)


def commitments_view_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """The commitments view with the L1 join tolerating already-prefixed hashes."""
    return _view(spark, base_dir, normalize_hash=True)


def commitments_page(spark: SparkSession, base_dir: str, page: int = 1, limit: int = listing.DEFAULT_LIMIT,
                     hash: str | None = None, block_number_l1: int | None = None) -> DataFrame:
    """One page of the view, newest target block first, with positions and the total match count."""
    return listing.commitments_page(_listing_view(spark, base_dir, hash, block_number_l1), page, limit, hash, block_number_l1)


def page_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target block its commitments and the rows before it in the listing, from an index stored with the view."""
    tables = _tables(spark, base_dir, [*schemas.STAGE_TABLES, "l1_transactions"])
    stored = versions.VersionedStore(spark, session.new_run_dir(spark, "page_index"))
    upkeep.sync(stored, {name: tables[name] for name in schemas.STAGE_TABLES}, tables["l1_transactions"])
    return listing.page_index(stored)


def commitments_total(spark: SparkSession, base_dir: str, hash: str | None = None,
                      block_number_l1: int | None = None) -> DataFrame:
    """The number of view rows passing the listing filters."""
    return listing.commitments_total(_listing_view(spark, base_dir, hash, block_number_l1), hash, block_number_l1)


def by_bid_hash(spark: SparkSession, base_dir: str, h: str | None = None) -> DataFrame:
    """View rows for one bid hash; without one, every row."""
    return listing.by_bid_hash(_listing_view(spark, base_dir, hash=h), h)


def by_l1_block(spark: SparkSession, base_dir: str, n: int | None = None) -> DataFrame:
    """View rows whose transaction landed in L1 block ``n``; the block reaches the L1 scan."""
    return listing.by_l1_block(_listing_view(spark, base_dir, block_number_l1=n), n)


def by_txn_hash(spark: SparkSession, base_dir: str, h: str | None = None) -> DataFrame:
    """Rows for one L1 hash; without ``h``, the most committed transaction of the
    normalized view is looked up, written in upper case without prefix."""
    normalized = _view(spark, base_dir, normalize_hash=True)
    if h is None:
        busiest = (
            normalized.groupBy(F.lower("txnHash").alias("h"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("h").asc())
            .first()
        )
        if busiest is None:
            return normalized.limit(0)
        h = busiest["h"][2:].upper()
    if not h or not h.strip():
        return normalized.limit(0)
    wanted = h.strip().lower()
    wanted = wanted if wanted.startswith("0x") else "0x" + wanted
    tables = _tables(spark, base_dir, [*schemas.STAGE_TABLES, "l1_transactions"])
    opened = tables[OPENED].where(hexcodec.lookup_form("txnHash") == F.lit(wanted))
    narrowed = view.narrow_to_opened(tables, opened, normalize_hash=True)
    return listing.by_txn_hash(view.view_from_tables(narrowed, normalize_hash=True), h)


def table_preview(spark: SparkSession, base_dir: str, table: str = OPENED) -> DataFrame:
    """Up to 50 stored rows of a table, all columns as stored."""
    session.configure(spark)
    return listing.table_preview(store.read_table(spark, base_dir, table, declared=False))


# --- rollups --------------------------------------------------------------------------

def daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per nearest UTC day: commitments, total and average bid, total decayed bid, slashes."""
    return rollup.daily_rollup(_view(spark, base_dir))


def _busiest(view_df: DataFrame, column: str, n: int) -> list[str]:
    """The ``n`` values of ``column`` with the most view rows (ties by value)."""
    top = (
        view_df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col(column).asc())
        .limit(n)
    )
    return [r[column] for r in top.collect()]


def daily_rollup_bidders(spark: SparkSession, base_dir: str, bidders_list=None) -> DataFrame:
    """Daily rollup for the given bidders; by default the two busiest bidders."""
    if bidders_list is None:
        bidders_list = _busiest(_view(spark, base_dir), "bidder", 2)
    wanted = rollup.as_list(bidders_list)
    where = {OPENED: F.col("bidder").isin(wanted)} if wanted else None
    return rollup.daily_rollup(_view(spark, base_dir, where=where), bidders=wanted)


def daily_rollup_providers(spark: SparkSession, base_dir: str, providers_list=None) -> DataFrame:
    """Daily rollup for the given providers; by default the two busiest providers."""
    if providers_list is None:
        providers_list = _busiest(_view(spark, base_dir), "committer", 2)
    wanted = rollup.as_list(providers_list)
    where = {UNOPENED: F.col("committer").isin(wanted)} if wanted else None
    return rollup.daily_rollup(_view(spark, base_dir, where=where), providers=wanted)


def daily_rollup_recent(spark: SparkSession, base_dir: str, days: int = 7,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Daily rollup over ``days`` days before ``as_of``; by default the latest opened log."""
    tables = _tables(spark, base_dir, [*schemas.STAGE_TABLES, "l1_transactions"])
    if as_of is None:
        latest = tables[OPENED].agg(F.max("timestamp").alias("t")).first()["t"]
        as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=latest or 0)
    tables[OPENED] = rollup.recent_opened(tables[OPENED], days, as_of)
    return rollup.daily_rollup(view.view_from_tables(tables), days=days, as_of=as_of)


def daily_rollup_combined(spark: SparkSession, base_dir: str, bidders_list=None, providers_list=None,
                          days: int = 7, as_of: dt.datetime | None = None) -> DataFrame:
    """Daily rollup of the rows that pass a bidder, a provider and a trailing-days filter together.

    By default the two busiest bidders, the two busiest providers and the days before the view's latest
    date. An empty list, or 0 days, means no such filter. All three reach the stage scans.
    """
    if None in (bidders_list, providers_list, as_of):
        whole = _view(spark, base_dir)
        bidders_list = _busiest(whole, "bidder", 2) if bidders_list is None else bidders_list
        providers_list = _busiest(whole, "committer", 2) if providers_list is None else providers_list
        if as_of is None:
            latest = whole.agg(F.max(F.unix_micros("date")).alias("m")).first()["m"] or 0
            as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest)
    wanted, providers = rollup.as_list(bidders_list), rollup.as_list(providers_list)
    tables = _tables(spark, base_dir, [*schemas.STAGE_TABLES, "l1_transactions"])
    tables[OPENED] = rollup.recent_opened(rollup.filter_members(tables[OPENED], "bidder", wanted), days, as_of)
    tables[UNOPENED] = rollup.filter_members(tables[UNOPENED], "committer", providers)
    return rollup.daily_rollup(view.view_from_tables(tables), wanted, providers, days, as_of)


# --- reports on the view --------------------------------------------------------------

def bidder_daily_stats(spark, base_dir):
    """Per bidder and UTC day: commitments, distinct bids, bid value and slashes."""
    return bidders.bidder_daily_stats(_view(spark, base_dir))


def bidder_spend(spark, base_dir):
    """Per bidder over the whole period: commitments, bids, providers, value, first and last activity."""
    return bidders.bidder_spend(_view(spark, base_dir))


def top_bidders(spark, base_dir, k: int = 10):
    """The ``k`` bidders with the largest total bid value."""
    return bidders.top_bidders(_view(spark, base_dir), k)


def bidder_provider_pairs(spark, base_dir):
    """Per bidder and provider: commitments, slashes and bid value."""
    return bidders.bidder_provider_pairs(_view(spark, base_dir))


def decay_multiplier_histogram(spark, base_dir):
    """View rows and bid value per decay-multiplier bucket."""
    return bids.decay_multiplier_histogram(_view(spark, base_dir))


def builder_provider_matrix(spark, base_dir):
    """View rows and bid value per builder graffiti and provider."""
    return l1.builder_provider_matrix(_view(spark, base_dir))


def inclusion_delay(spark, base_dir):
    """Commitments per provider by L1 blocks between requested and actual inclusion."""
    return providers.inclusion_delay(_view(spark, base_dir))


def provider_daily_stats(spark, base_dir):
    """Per provider and UTC day: commitments, slashes, slash rate and bid value."""
    return providers.provider_daily_stats(_view(spark, base_dir))


def provider_daily_rank(spark, base_dir):
    """Providers ranked within each UTC day by total decayed bid value."""
    return providers.provider_daily_rank(_view(spark, base_dir))


def provider_cumulative_bids(spark, base_dir):
    """Daily and running bid value per provider."""
    return providers.provider_cumulative_bids(_view(spark, base_dir))


def decay_loss(spark, base_dir):
    """Bid value lost or gained through dispatch timing, per provider and day."""
    return providers.decay_loss(_view(spark, base_dir))


def contract_violations(spark, base_dir):
    """Split the view into a valid and a quarantine table in a new run folder under
    the shared folder, with the number of rows of both in a summary table beside
    them; returns the quarantined rows with their violations."""
    out = session.new_run_dir(spark, "contract_violations")
    quarantine = f"{out}/commitments_quarantine.parquet"
    valid, rejected = quality.split_by_contract(_view(spark, base_dir), f"{out}/commitments_valid.parquet", quarantine)
    LOG.info("%d rows keep the contract, %d break it; tables in %s", valid, rejected, out)
    summary = spark.createDataFrame([(valid, rejected)], "valid_rows long, rejected_rows long")
    summary.write.parquet(f"{out}/summary.parquet")
    return spark.read.parquet(quarantine).select("commitmentIndex", "bidHash", "violations")


def commitment_funnel(spark, base_dir):
    """Daily funnel of commitments through the stages and into the view."""
    tables = _tables(spark, base_dir, [*schemas.STAGE_TABLES, "l1_transactions"])
    return quality.commitment_funnel(
        tables[UNOPENED], tables[OPENED], tables[PROCESSED], view.view_from_tables(tables)
    )


# --- reports on the opened logs ---------------------------------------------------------

def bid_decay(spark, base_dir):
    """Each opened log's bid in ETH, decay window, dispatch range, multiplier and decayed bid."""
    return bids.bid_decay(_opened(spark, base_dir))


def bid_decay_clamped(spark, base_dir):
    """As ``bid_decay`` with negative multipliers floored at zero."""
    return bids.bid_decay(_opened(spark, base_dir), clamp=True)


def bid_competition(spark, base_dir):
    """Per bid hash: committing providers, commitments, bidder and bid value."""
    return bids.bid_competition(_opened(spark, base_dir))


def txn_reuse(spark, base_dir):
    """L1 transactions that more than one bid tried to get preconfirmed."""
    return bids.txn_reuse(_opened(spark, base_dir))


def reverting_hashes(spark, base_dir):
    """One row per log and hash of its list of transactions allowed to revert."""
    return bids.reverting_hashes(_opened(spark, base_dir))


def approx_bid_quantiles(spark, base_dir):
    """Per provider: log count and sketch-based p50, p90 and p99 of bid value."""
    return bids.approx_bid_quantiles(_opened(spark, base_dir))


def distinct_bidders_daily(spark, base_dir):
    """Exact daily distinct bidders, providers, commitments and bids."""
    return bidders.distinct_bidders_daily(_opened(spark, base_dir))


def approx_distinct_bidders_daily(spark, base_dir):
    """Daily distinct bidders estimated with a HyperLogLog++ sketch."""
    return bidders.approx_distinct_bidders_daily(_opened(spark, base_dir))


def incremental_event_read(spark, base_dir, cursor: int = 0, table: str = OPENED):
    """Landed rows of one event type from block ``cursor`` on, all columns, copies kept."""
    session.configure(spark)
    return store.read_table(spark, base_dir, table, declared=False).where(F.col("block_number") >= F.lit(int(cursor)))


# --- stage and provider reports ------------------------------------------------------------

def provider_reliability(spark, base_dir):
    """Per provider: committed, opened, processed, slashed, on time, and slash rate."""
    t = _tables(spark, base_dir, [*schemas.STAGE_TABLES, "l1_chain_txs"])
    return providers.provider_reliability(t[UNOPENED], t[OPENED], t[PROCESSED], t["l1_chain_txs"])


def stage_latency(spark, base_dir):
    """Per provider: exact p50 and p90 of unopened-to-opened and opened-to-processed delays."""
    t = _tables(spark, base_dir, schemas.STAGE_TABLES)
    return providers.stage_latency(t[UNOPENED], t[OPENED], t[PROCESSED])


def orphan_stages(spark, base_dir):
    """Commitments present in some stage and missing from another."""
    t = _tables(spark, base_dir, schemas.STAGE_TABLES)
    return quality.orphan_stages(t[UNOPENED], t[OPENED], t[PROCESSED])


def provider_winner_share(spark, base_dir):
    """Per winner: announced L1 blocks won and share of all announced blocks."""
    return providers.provider_winner_share(_tables(spark, base_dir, ["newl1block"])["newl1block"])


def winner_commitments(spark, base_dir):
    """Per announced L1 block: winner, commitments targeting it, and those by the winner."""
    t = _tables(spark, base_dir, ["newl1block", OPENED])
    return providers.winner_commitments(t["newl1block"], t[OPENED])


def slash_by_inclusion(spark, base_dir):
    """Slash rate of processed commitments by when their transaction landed on L1."""
    t = _tables(spark, base_dir, [OPENED, PROCESSED, "l1_chain_txs"])
    return providers.slash_by_inclusion(t[OPENED], t[PROCESSED], t["l1_chain_txs"])


# --- L1 reports -----------------------------------------------------------------------------

def graffiti_decode(spark, base_dir):
    """Each distinct builder graffiti value decoded to text."""
    return l1.graffiti_decode(_tables(spark, base_dir, ["l1_chain_txs"])["l1_chain_txs"])


def _chain_and_opened(spark, base_dir):
    t = _tables(spark, base_dir, ["l1_chain_txs", OPENED])
    return t["l1_chain_txs"], t[OPENED]


def builder_share(spark, base_dir):
    """Per builder graffiti: L1 blocks, transactions and preconfirmed transactions."""
    return l1.builder_share(*_chain_and_opened(spark, base_dir))


def block_preconf_density(spark, base_dir):
    """Per L1 block holding preconfirmed transactions: counts, providers and gas."""
    return l1.block_preconf_density(*_chain_and_opened(spark, base_dir))


def preconf_fee_premium(spark, base_dir):
    """Daily mean priority fee of preconfirmed versus other L1 transactions."""
    return l1.preconf_fee_premium(*_chain_and_opened(spark, base_dir))


def missed_inclusions(spark, base_dir):
    """Opened logs whose transaction never appears on L1, with the slash outcome."""
    t = _tables(spark, base_dir, [OPENED, PROCESSED, "l1_chain_txs"])
    return l1.missed_inclusions(t[OPENED], t[PROCESSED], t["l1_chain_txs"])


def txn_hash_match(spark, base_dir):
    """Per stored transaction hash text: which hash forms find an L1 transaction."""
    chain_txs, opened = _chain_and_opened(spark, base_dir)
    return l1.txn_hash_match(opened, chain_txs)


def l1_block_consistency(spark, base_dir):
    """L1 blocks whose rows disagree on block-level fields across the two L1 tables."""
    t = _tables(spark, base_dir, ["l1_chain_txs", "l1_transactions"])
    return l1.l1_block_consistency(t["l1_chain_txs"], t["l1_transactions"])


def l1_lookup(spark, base_dir):
    """L1 source rows of the hashes the opened commitments want."""
    chain_txs, opened = _chain_and_opened(spark, base_dir)
    return backfill.l1_lookup(chain_txs, backfill.wanted_hashes(opened))


def pending_commitments(spark, base_dir):
    """Opened rows whose target block lies above the stored L1 cursor."""
    t = _tables(spark, base_dir, [OPENED, "l1_transactions"])
    return backfill.pending_commitments(t[OPENED], t["l1_transactions"])


# --- landing quality and chain -----------------------------------------------------------------

def duplicate_landings(spark, base_dir):
    """Event logs landed more than once, with copy counts and first and last landing."""
    return quality.duplicate_landings(_events(spark, base_dir))


def late_landings(spark, base_dir):
    """Event logs that first landed after a log of a later block had landed."""
    return quality.late_landings(_events(spark, base_dir))


def ingest_lag_quantiles(spark, base_dir):
    """Per event type and UTC day: logs, sketch-based p50 and p99 landing lag, exact max."""
    return quality.ingest_lag_quantiles(_events(spark, base_dir))


def enrich_events(spark, base_dir):
    """Each event log with the commit-chain transaction and block fields that emitted it."""
    t = _tables(spark, base_dir, [*schemas.EVENT_TABLES, "chain_transactions"])
    return chain.enrich_events({k: t[k] for k in schemas.EVENT_TABLES}, t["chain_transactions"])


def provider_chain_costs(spark, base_dir):
    """Per sender and UTC day on the commit chain: transactions, gas and exact fees."""
    return chain.provider_chain_costs(_tables(spark, base_dir, ["chain_transactions"])["chain_transactions"])


def hex_format_check(spark, base_dir):
    """Counts of badly formed hex values per table and column; offending rows are
    written to quarantine tables in a new run folder under the shared folder."""
    tables = _tables(spark, base_dir, schemas.STORED_TABLES)
    return quality.hex_check(tables, f"{session.new_run_dir(spark, 'hex_format_check')}/hex_quarantine.parquet")


def dedupe_events(spark, base_dir, table: str = OPENED):
    """Write every event table de-duplicated per log to a new run folder under the
    shared folder; returns the written ``table``."""
    out = session.new_run_dir(spark, "dedupe_events")
    written = ingest.dedupe_events(spark, _events(spark, base_dir), out)
    return spark.read.parquet(written[table])


# --- catalog ---------------------------------------------------------------------------------------

def table_inventory(spark, base_dir):
    """Every stored table with its row count and sizes in MiB, from Parquet footers."""
    session.configure(spark)
    frames = {n: store.read_table(spark, base_dir, n, declared=False) for n in schemas.STORED_TABLES}
    return inventory.table_inventory(frames)


def column_inventory(spark, base_dir, names=None):
    """Columns of the stored tables in order with types and non-null counts."""
    session.configure(spark)
    return inventory.column_inventory(spark, base_dir, names or schemas.STORED_TABLES)


def resume_cursor(spark, base_dir):
    """Each stored table's next block to fetch."""
    session.configure(spark)
    return inventory.resume_cursors(spark, base_dir, [*schemas.EVENT_TABLES, "l1_transactions"])


def commitment_lifecycle(spark, base_dir):
    """Per commitment: first time of each stage, provider, target and actual L1 block, slash outcome."""
    t = _tables(spark, base_dir, [*schemas.STAGE_TABLES, "l1_chain_txs"])
    return providers.commitment_lifecycle(t[UNOPENED], t[OPENED], t[PROCESSED], t["l1_chain_txs"])


def builder_inclusion_timeliness(spark, base_dir):
    """Per builder graffiti: opened logs included on time, late or early."""
    return l1.builder_inclusion_timeliness(*_chain_and_opened(spark, base_dir))


# --- changes over time ------------------------------------------------------------------------------

def late_stage_arrivals(spark, base_dir):
    """Commitments whose stages landed out of order, with the lag in seconds."""
    t = _tables(spark, base_dir, schemas.STAGE_TABLES)
    return trends.late_stage_arrivals(t[UNOPENED], t[OPENED], t[PROCESSED])


def provider_weekly_slash_trend(spark, base_dir):
    """Per provider and ISO week: slash rate and its change from the week before."""
    t = _tables(spark, base_dir, schemas.STAGE_TABLES)
    return trends.provider_weekly_slash_trend(t[UNOPENED], t[OPENED], t[PROCESSED])


def rollup_restatements(spark, base_dir):
    """How each rollup day's figures grew as late logs landed."""
    tables = _tables(spark, base_dir, [*schemas.STAGE_TABLES, "l1_transactions"])
    return trends.rollup_restatements(view.view_from_tables(tables, with_known_at=True))


def bidder_clusters(spark, base_dir):
    """Each bidder's group of bidders that want the same transactions, directly or through others."""
    return bidders.bidder_clusters(_opened(spark, base_dir))
