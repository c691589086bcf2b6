"""Approximate aggregates for dashboards over very large histories.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``) and
distinct counts use HyperLogLog++ (``approx_count_distinct``): both aggregate
map-side into fixed-size sketches, so memory per group stays bounded however
many rows a division or month holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile accuracy: rank error at most n / ACCURACY, well inside 1% of n.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_division_median_days(opps: DataFrame) -> DataFrame:
    closed = opps.where(F.col("is_won").isNotNull() & (F.col("total_days_in_funnel") > 0))
    return closed.groupBy("division").agg(
        F.count(F.lit(1)).alias("deals"),
        F.percentile_approx("total_days_in_funnel", 0.5, ACCURACY).cast("int").alias("approx_median_days"),
    )


def approx_engaged_accounts(acts: DataFrame, opps: DataFrame) -> DataFrame:
    deals = opps.select(F.col("opportunity_id").alias("_oid"), "account_id")
    dated = acts.select("opportunity_id", "activity_date").where(F.col("activity_date").isNotNull())
    j = dated.join(deals, F.col("opportunity_id") == F.col("_oid"))
    return j.groupBy(F.trunc("activity_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("activities"),
        F.approx_count_distinct("account_id", DISTINCT_RSD).alias("approx_accounts"),
    )


def approx_probability_deciles(scored: DataFrame) -> DataFrame:
    open_scored = scored.where((F.col("is_open") == 1) & F.col("win_probability").isNotNull())
    qs = F.array(*[F.lit(k / 10) for k in range(1, 10)])
    agg = open_scored.groupBy("division").agg(
        F.count(F.lit(1)).alias("deals"),
        F.percentile_approx("win_probability", qs, ACCURACY).alias("_q"),
    )
    return agg.select("division", "deals", F.posexplode("_q").alias("_pos", "value")).select(
        "division", (F.col("_pos") + 1).cast("int").alias("decile"), "deals", "value"
    )
