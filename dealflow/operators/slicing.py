"""Deal measures by any columns under any filters, and red, amber or green for any measure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions import columns as X

#: measure, status, low, whether low is inside, high, whether high is inside; NULL leaves an end open.
BAND_SCHEMA = "measure string, status string, low double, low_inside boolean, high double, high_inside boolean"
BANDS = [
    ("win_probability", "red", None, False, 0.35, False),
    ("win_probability", "amber", 0.35, True, 0.60, True),
    ("win_probability", "green", 0.60, False, None, False),
    ("pipeline_coverage", "red", None, False, 2.0, False),
    ("pipeline_coverage", "amber", 2.0, True, 4.0, True),
    ("pipeline_coverage", "green", 4.0, False, None, False),
    ("open_deals", "green", None, False, 30.0, True),
    ("open_deals", "red", 30.0, False, None, False),
    ("max_days_silent", "green", None, False, 60.0, True),
    ("max_days_silent", "amber", 60.0, False, 90.0, True),
    ("max_days_silent", "red", 90.0, False, None, False),
]
DATES = {"created": "created_date", "closed": "close_date_actual", "expected_close": "expected_close_date"}


def _with_prefix(df: DataFrame, prefix: str, key: str) -> DataFrame:
    return df.select(F.col(key).alias("_key"), *(
        F.col(c).alias(c if c.startswith(prefix) else prefix + c) for c in df.columns if c != key))


def sliceable_deals(scored: DataFrame, accounts: DataFrame, users: DataFrame, wanted: set[str]) -> DataFrame:
    """Scored deals with what ``wanted`` needs of their client (``account_...``), their
    owner (``agent_...``) and the month, quarter and year of their dates (``created_quarter``)."""
    deals = scored
    for df, prefix, key, ref in ((accounts, "account_", "account_id", "account_id"), (users, "agent_", "user_id", "owner_user_id")):
        side = _with_prefix(df, prefix, key)
        extra = [c for c in side.columns if c in wanted and c not in scored.columns]
        if extra:
            side = side.select("_key", *extra)
            deals = deals.join(side, deals[ref] == side["_key"], "left").drop("_key")
    for name, date in DATES.items():
        deals = deals.withColumns({
            f"{name}_month": F.trunc(date, "month"), f"{name}_quarter": F.trunc(date, "quarter"), f"{name}_year": F.year(date)})
    return deals


def _accepted(filters: Mapping[str, Sequence]):
    """True where every column has one of its accepted values; None accepts NULL."""
    held = F.lit(True)
    for name, values in filters.items():
        known = F.coalesce(F.col(name).isin([v for v in values if v is not None]), F.lit(False))
        held = held & (known | F.col(name).isNull() if None in values else known)
    return held


def slice_deals(deals: DataFrame, slices: Sequence[str], filters: Mapping[str, Sequence]) -> DataFrame:
    """Counts, values and win rate of the deals that pass ``filters``, per combination of ``slices``.

    ``win_rate_py`` is the combination's win rate one year earlier. Filters on
    dates don't hide that year. It is NULL unless a period is among the slices.
    """
    periods = {f"{d}_{p}" for d in DATES for p in ("month", "quarter", "year")} | {"fiscal_year"}
    dated = {c: v for c, v in filters.items() if c in periods | set(DATES.values())}
    kept, is_open, won, closed = F.col("_kept"), F.col("is_open") == 1, F.col("is_won") == 1, F.col("is_won").isNotNull()
    per = deals.where(_accepted({c: v for c, v in filters.items() if c not in dated})).withColumn("_kept", _accepted(dated)).groupBy(*slices).agg(
        F.count_if(kept).alias("_deals"),
        F.count_if(kept & is_open).alias("open_deals"),
        F.sum(F.when(kept & is_open, F.col("amount"))).alias("open_value"),
        F.sum(F.when(kept & is_open, F.col("amount") * F.col("win_probability"))).alias("weighted_open_value"),
        F.count_if(kept & closed).alias("closed_deals"),
        F.count_if(kept & won).alias("won_deals"),
        X.safe_divide(F.count_if(won), F.count_if(closed)).alias("_rate"),
    )
    measures = ["open_deals", "open_value", "weighted_open_value", "closed_deals", "won_deals"]
    rate = X.safe_divide("won_deals", "closed_deals").alias("win_rate")
    moved = [c for c in slices if c in periods]
    if not moved:
        return per.where("_deals > 0").select(*slices, *measures, rate, F.lit(None).cast("double").alias("win_rate_py"))

    # Each combination also tells its rate to the one a year later.
    def later(c: str):
        if c not in moved:
            return F.col(c)
        return (F.col(c) + 1).cast(deals.schema[c].dataType).alias(c) if c.endswith("year") else F.add_months(c, 12).alias(c)

    told = F.array(F.struct(*slices, F.lit(False).alias("_past")), F.struct(*(later(c).alias(c) for c in slices), F.lit(True).alias("_past")))
    both = per.select(F.explode(told).alias("_at"), "_deals", *measures, "_rate").select("_at.*", "_deals", *measures, "_rate")
    for c in moved:
        both = both.where(~F.col("_past") | F.col(c).isNotNull())
    return both.groupBy(*slices).agg(
        *(F.max(F.when(~F.col("_past"), F.col(m))).alias(m) for m in ("_deals", *measures)),
        F.max(F.when(F.col("_past"), F.col("_rate"))).alias("win_rate_py"),
    ).where("_deals > 0").select(*slices, *measures, rate, "win_rate_py")


def with_status(values: DataFrame, bands: DataFrame) -> DataFrame:
    """``values`` (measure, subject, value) with the status of the band that holds the value, else NULL."""
    per = bands.groupBy("measure").agg(F.array_sort(F.collect_list(F.struct("low", "high", "low_inside", "high_inside", "status"))).alias("_bands"))
    v = F.col("value")

    def holds(b):
        above = b["low"].isNull() | (v > b["low"]) | (b["low_inside"] & (v == b["low"]))
        below = b["high"].isNull() | (v < b["high"]) | (b["high_inside"] & (v == b["high"]))
        return v.isNotNull() & above & below

    return values.join(per, "measure", "left").select(
        "measure", "subject", "value", F.get(F.filter("_bands", holds), F.lit(0))["status"].alias("status"))
