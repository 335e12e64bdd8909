"""The long-running jobs from the command line.

    python -m commitlens.service sync /landing /reports --l1 /chain/l1_chain_txs.parquet --every 30
    python -m commitlens.service ingest /landing /tables
    python -m commitlens.service backfill /tables --l1 /chain/l1_chain_txs.parquet

`sync` runs the whole service: each pass stores newly landed logs, looks up their L1 transactions and updates the reports
in a versioned store. `ingest` and `backfill` each do one of the first two steps for plain tables. All go on where the
last run stopped. A landing folder has one folder of files per event type.
"""

from __future__ import annotations

import argparse
import logging
import sys
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from commitlens import schemas, session
from commitlens.operators import backfill, ingest, upkeep
from commitlens.sources import tables, versions

LOG = logging.getLogger(__name__)


def landed(spark: SparkSession, landing_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """What has landed so far of each event type, with every column that any file has.

    Columns that a table does not declare thus reach the ingest, which refuses them. A type without a folder is left out.
    """
    found = {}
    for name in schemas.EVENT_TABLES:
        reader = spark.read.option("mergeSchema", True).option("primitivesAsString", True).format(fmt)
        try:
            found[name] = reader.load(f"{landing_dir.rstrip('/')}/{name}")
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
    return found


def sync(spark: SparkSession, landing_dir: str, store_dir: str, l1: str, fmt: str, every: float, passes: int | None) -> list[upkeep.Step]:
    """Run passes of the whole service, `every` so many seconds, for ever or as often as `passes` says."""
    store, steps = versions.VersionedStore(spark, store_dir), []
    while passes is None or len(steps) < passes:
        if steps:
            time.sleep(every)
        step = upkeep.sync(store, landed(spark, landing_dir, fmt), spark.read.parquet(l1))
        LOG.info("version %s: stored %s, view rows gained %s, lost %s, failed %s", step.version, step.stored, step.gained, step.lost, step.failed)
        steps = [*steps, step] if passes else [step]
    return steps


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m commitlens.service", description="Keep preconfirmation tables and reports up to date.")
    commands = parser.add_subparsers(dest="command", required=True)
    whole = commands.add_parser("sync", help="ingest, backfill and update the reports, pass after pass")
    single = commands.add_parser("ingest", help="store newly landed logs once")
    for command in (whole, single):
        command.add_argument("landing_dir", help="folder with one folder of landed files per event type")
        command.add_argument("--format", default="parquet", choices=["parquet", "json"], help="format of the landed files")
    fill = commands.add_parser("backfill", help="store the L1 transactions that stored commitments mention")
    for command in (whole, single, fill):
        command.add_argument("store_dir", help="folder of the stored tables")
    for command in (whole, fill):
        command.add_argument("--l1", required=True, help="Parquet table of L1 transactions to look up")
    whole.add_argument("--every", type=float, default=30, help="seconds between passes")
    whole.add_argument("--passes", type=int, help="stop after so many passes")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = session.configure(SparkSession.builder.appName(f"commitlens-{args.command}").getOrCreate())
    if args.command == "sync":
        failed = sync(spark, args.landing_dir, args.store_dir, args.l1, args.format, args.every, args.passes)[-1].failed
    elif args.command == "ingest":
        statuses = ingest.event_ingest(spark, landed(spark, args.landing_dir, args.format), args.store_dir)
        failed = {s.event_type: s.error for s in statuses if s.error}
        LOG.info("appended %s, failed %s", {s.event_type: s.rows_appended for s in statuses}, failed)
    else:
        opened = tables.read_table(spark, args.store_dir, "openedcommitmentstored")
        rows = backfill.l1_backfill(spark, opened, args.store_dir, spark.read.schema(schemas.L1_TRANSACTION).parquet(args.l1))
        failed = {}
        LOG.info("appended %s L1 transactions", rows.count())
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
