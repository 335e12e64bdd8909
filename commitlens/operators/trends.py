"""Reports on how figures and landings change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlens.functions import timecols
from commitlens.operators import rollup
from commitlens.sources import tables as store


def late_stage_arrivals(unopened: DataFrame, opened: DataFrame, processed: DataFrame) -> DataFrame:
    """Commitments with a stage that first landed after a later one, and by how many seconds.

    The largest lag is the look-back that a view kept from a stream needs. The
    first landings of all stages come from one union and one aggregate.
    """
    stages = {"unopened": unopened, "opened": opened, "processed": processed}
    landings = store.union_all(
        df.select("commitmentIndex", *[(F.col("landed_at") if s == name else F.lit(None).cast("timestamp")).alias(s) for s in stages])
        for name, df in stages.items()
    )
    first = landings.groupBy("commitmentIndex").agg(*[F.min(s).alias(f"{s}_landed_at") for s in stages])

    def lag(stage: str, later):
        late = F.unix_micros(f"{stage}_landed_at") - F.unix_micros(later)
        return F.when(late > 0, late / F.lit(1_000_000))

    lags = first.withColumns(
        {
            "unopened_lag_s": lag("unopened", F.least("opened_landed_at", "processed_landed_at")),
            "opened_lag_s": lag("opened", F.col("processed_landed_at")),
        }
    )
    return lags.where(F.col("unopened_lag_s").isNotNull() | F.col("opened_lag_s").isNotNull())


def provider_weekly_slash_trend(unopened: DataFrame, opened: DataFrame, processed: DataFrame) -> DataFrame:
    """Per provider and ISO week: processed and slashed commitments, slash rate and its change from the week before.

    A commitment belongs to the UTC week of its earliest processed log. The
    change is null when the provider has no row for the week directly before.
    """
    outcomes = processed.groupBy("commitmentIndex").agg(F.min("timestamp").alias("t"), F.max("isSlash").alias("slashed"))
    settled = outcomes.join(opened.select("commitmentIndex"), "commitmentIndex", "left_semi")
    day = timecols.day_of_millis("t")
    # weekday counts from Monday as 0
    rows = unopened.select("committer", "commitmentIndex").distinct().join(
        settled.select("commitmentIndex", "slashed", F.date_sub(day, F.weekday(day)).alias("week_start")), "commitmentIndex"
    )
    weekly = rows.groupBy("committer", "week_start").agg(
        F.count(F.lit(1)).alias("processed"), F.count_if("slashed").alias("slashed")
    ).withColumn("slash_rate", (F.col("slashed") / F.col("processed")).cast("double"))
    weeks = Window.partitionBy("committer").orderBy("week_start")
    follows = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return weekly.withColumn("slash_rate_change", F.when(follows, F.col("slash_rate") - F.lag("slash_rate").over(weeks)))


def rollup_restatements(view: DataFrame) -> DataFrame:
    """How each day's rollup figures grew: one row per rollup day and calendar day on which rows became known.

    ``view`` carries ``known_at``. Rows are first summed per pair of days, so the
    running totals pass over as many rows as there are pairs.
    """
    known = view.groupBy(timecols.nearest_day("date").alias("_day"), timecols.day_of("known_at").alias("known_on"))
    daily = known.agg(*rollup.summary_aggregates())
    so_far = Window.partitionBy("_day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = ["preconf_count", "total_bid", "total_decayed_bid", "slash_count"]
    return daily.select(
        timecols.day_label("_day").alias("group_by_value"),
        "known_on",
        F.col("preconf_count").alias("new_commitments"),
        *[F.sum(c).over(so_far).alias(c) for c in figures],
    )
