"""Deal versions as the warehouse knew them: when each was current, and what that says.

The nightly extracts bring every version of a deal, sometimes late, twice or
after its successor. A version is current from its arrival until a higher one
arrives. Periods follow from the distinct versions alone, so it doesn't matter
in which order or how often they came.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions import columns as X

KEY = ["opportunity_id", "version_no"]
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def delivery_order(raw_columns: list[str]) -> list[Column]:
    """Which delivery of a version counts, greatest first: the earliest, then the greatest raw values."""
    return [F.expr(f"{EPOCH} - extracted_at"), *map(F.col, raw_columns)]


def version_periods(versions: DataFrame) -> DataFrame:
    """When each version of ``versions`` (one row per normalized id and version_no) was current.

    ``valid_to`` is the arrival of the first higher version. A version that came
    with a higher one or after it was never current and is left out, so the
    periods of a deal neither overlap nor leave gaps, and its last one is open.
    """
    higher = Window.partitionBy("opportunity_id").orderBy(F.desc("version_no")).rowsBetween(Window.unboundedPreceding, -1)
    valid_to = F.min("extracted_at").over(higher)
    return versions.withColumn("valid_to", valid_to).where("valid_to IS NULL OR extracted_at < valid_to").select(
        *KEY, F.col("extracted_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        F.trim("stage").alias("stage"), "amount", "discount_pct", X.parse_date("expected_close_date").alias("expected_close_date"),
        X.to_int("is_won").alias("is_won"), X.to_int("is_open").alias("is_open"))


def deal_versions(changes: DataFrame) -> DataFrame:
    """The periods of all versions in ``changes``, the raw extracts, computed in one go."""
    columns = changes.columns
    best = changes.groupBy(X.norm_id("opportunity_id").alias("_id"), "version_no").agg(
        F.max(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(delivery_order(columns))],
                       *[F.col(c) for c in columns if c not in KEY])).alias("_best"))
    return version_periods(best.select(F.col("_id").alias("opportunity_id"), "version_no",
                                       *[F.col(f"_best.{c}").alias(c) for c in columns if c not in KEY]))


def current_on(periods: DataFrame, days: DataFrame, day: str) -> DataFrame:
    """For each row of ``days`` (opportunity_id, ``day``), the deal's version that was current at the end of that day."""
    end = F.date_add(F.col(day), 1).cast("timestamp_ntz")
    held = periods.withColumnRenamed("opportunity_id", "_deal")
    return days.join(held, (F.col("opportunity_id") == F.col("_deal")) & (F.col("valid_from") < end)
                     & (F.col("valid_to").isNull() | (F.col("valid_to") >= end))).drop("_deal")


def month_end_open_value(periods: DataFrame, deals: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Open value per division at each month end up to ``as_of``, and what moved it since the month before.

    Each deal adds a row only for the months in which another version became its
    month-end state. These are turned into signed changes, summed per month and
    division, and running totals of the sums give the stock. Amounts are summed
    as decimals, so what comes in and goes out cancels exactly.
    """
    # A version is seen at month ends from that of its arrival to the one before its successor's.
    month, until = F.last_day(F.to_date("valid_from")), F.last_day(F.to_date("valid_to"))
    in_order = Window.partitionBy("opportunity_id").orderBy("month_end")
    seen = periods.where(until.isNull() | (month < until)).select(
        "opportunity_id", month.alias("month_end"), "is_won", (F.coalesce("is_open", F.lit(0)) == 1).alias("open"),
        F.coalesce("amount", F.lit(0.0)).cast("decimal(28,6)").alias("value"))
    was_open = F.coalesce(F.lag("open").over(in_order), F.lit(False))
    moves = seen.select("*", was_open.alias("was_open"), F.lag("value").over(in_order).alias("old_value")).where(
        (F.col("open") | F.col("was_open")) & (F.col("month_end") <= X.as_of_lit(as_of)))
    is_open, before, won = F.col("open"), F.col("was_open"), F.coalesce(F.col("is_won") == 1, F.lit(False))
    parts = {
        "opened": F.when(is_open & ~before, 1).when(before & ~is_open, -1).otherwise(0),
        "added_value": F.when(is_open & ~before, F.col("value")),
        "repriced_value": F.when(is_open & before, F.col("value") - F.col("old_value")),
        "won_value": F.when(before & ~is_open & won, F.col("old_value")),
        "dropped_value": F.when(before & ~is_open & ~won, F.col("old_value")),
    }
    names = deals.select(F.col("opportunity_id").alias("_deal"), "division")
    changes = moves.join(names, F.col("opportunity_id") == F.col("_deal"), "left").groupBy("division", "month_end").agg(
        *[F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in parts.items()])

    # Months without changes still have a stock: one row per division and month, from its first change on.
    step = F.expr("interval 1 month")
    calendar = changes.groupBy("division").agg(F.min("month_end").alias("first")).select(
        "division", F.explode(F.sequence(F.trunc("first", "month"), F.trunc(X.as_of_lit(as_of), "month"), step)).alias("_first_day"))
    calendar = calendar.select("division", F.last_day("_first_day").alias("month_end")).where(F.col("month_end") <= X.as_of_lit(as_of))
    filled = calendar.unionByName(changes, allowMissingColumns=True).groupBy("division", "month_end").agg(
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in parts])
    so_far = Window.partitionBy("division").orderBy("month_end")
    net = F.col("added_value") + F.col("repriced_value") - F.col("won_value") - F.col("dropped_value")
    stock = filled.withColumns({"open_deals": F.sum("opened").over(so_far).cast("long"), "closing_value": F.sum(net).over(so_far)})
    return stock.where((F.col("open_deals") > 0) | (F.col("open_deals") > F.col("opened"))).select(
        "month_end", "division", "open_deals", (F.col("closing_value") - net).cast("double").alias("opening_value"),
        *[F.col(c).cast("double").alias(c) for c in ("added_value", "repriced_value", "won_value", "dropped_value", "closing_value")])
