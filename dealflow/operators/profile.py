"""Profiling of the deal and feature tables: balance, outcomes, signal, NULLs, correlation.

Each function returns the table behind one exploratory chart. Wide statistics
are computed in one pass: NULL counts in a single aggregation, and pairwise
correlations from masked moment matrices accumulated per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow import config
from dealflow.functions import columns as X
from dealflow.functions.frames import attach_row

# Twelve features whose won/lost distributions are compared.
SIGNAL_FEATURES = [
    "deal_value_log",
    "discount_pct",
    "total_days_in_funnel",
    "days_in_negotiation_stage",
    "agent_trailing_12m_win_rate",
    "client_win_rate",
    "engagement_score",
    "days_since_last_activity",
    "stage_regression_count",
    "deal_velocity_score",
    "line_item_count",
    "contract_revision_count",
]


def class_balance(split: DataFrame) -> DataFrame:
    t = F.col("target_is_won")
    agg = split.groupBy("ml_split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t == 1).alias("won"),
        F.count_if(t == 0).alias("lost"),
        F.count_if(t.isNull()).alias("open"),
    )
    return agg.select(
        "ml_split", "rows", "won", "lost", "open",
        X.safe_divide("won", "rows").alias("won_share"),
        X.safe_divide("lost", "rows").alias("lost_share"),
        X.safe_divide("open", "rows").alias("open_share"),
        X.safe_divide("lost", "won").alias("lost_to_won"),
    )


def outcomes_by_year(opps: DataFrame) -> DataFrame:
    return opps.where(F.col("is_won").isNotNull()).groupBy("fiscal_year").agg(
        F.count_if(F.col("is_won") == 1).alias("won"),
        F.count_if(F.col("is_won") == 0).alias("lost"),
    )


def _long(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """(feature, value, label) rows with NULL values dropped."""
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.col(label).alias("label"), F.explode(arr).alias("_f")).select(
        "label", "_f.feature", "_f.value").where(F.col("value").isNotNull())


def feature_signal(features: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Box-plot statistics per feature and outcome over closed deals, and the median gap.

    Whiskers reach the most extreme values within 1.5 IQR of the quartiles.
    """
    cols = cols or SIGNAL_FEATURES
    closed = features.where(F.col("target_is_won").isNotNull())
    long = _long(closed, cols, "target_is_won")
    stats = long.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max("value").alias("max"),
    ).select("feature", "label", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"), "max")
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select("feature", "label", (F.col("q1") - 1.5 * iqr).alias("_lo"),
                          (F.col("q3") + 1.5 * iqr).alias("_hi"))
    whiskers = long.join(F.broadcast(fences), ["feature", "label"]).groupBy("feature", "label").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("upper_whisker"),
    )
    gaps = stats.groupBy("feature").agg(
        F.abs(F.max(F.when(F.col("label") == 1, F.col("median")))
              - F.max(F.when(F.col("label") == 0, F.col("median")))).alias("median_gap")
    )
    return stats.join(whiskers, ["feature", "label"]).join(gaps, "feature").select(
        "feature", F.col("label").alias("target_is_won"), "n", "min", "lower_whisker", "q1", "median", "q3",
        "upper_whisker", "max", "median_gap",
    )


def null_report(df: DataFrame) -> DataFrame:
    """NULL count and percentage per column, non-zero only, largest first."""
    cols = [c for c in df.columns if c != "_loaded_at"]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
    return (
        agg.select("_rows", F.explode(arr).alias("_c"))
        .select("_c.column_name", "_c.null_count", "_rows")
        .where(F.col("null_count") > 0)
        .select("column_name", "null_count", F.round(100.0 * F.col("null_count") / F.col("_rows"), 2).alias("null_pct"))
        .orderBy(F.col("null_count").desc(), "column_name")
    )


MOMENT_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("n", T.DoubleType()), T.StructField("sx", T.DoubleType()),
    T.StructField("sy", T.DoubleType()), T.StructField("sxx", T.DoubleType()),
    T.StructField("syy", T.DoubleType()), T.StructField("sxy", T.DoubleType()),
])


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Masked pairwise moments of one partition: for every pair (i < j), sums over
    rows where both values are present."""
    total = None
    for pdf in batches:
        x = pdf.to_numpy(dtype="float64", na_value=np.nan)
        m = (~np.isnan(x)).astype("float64")
        xz = np.where(m > 0, x, 0.0)
        part = [m.T @ m, xz.T @ m, (xz * xz).T @ m, xz.T @ xz]
        total = part if total is None else [a + b for a, b in zip(total, part)]
    if total is None:
        return
    n, sx, sxx, sxy = total
    k = n.shape[0]
    iu, ju = np.triu_indices(k, 1)
    yield pd.DataFrame({
        "i": iu.astype("int32"), "j": ju.astype("int32"), "n": n[iu, ju],
        "sx": sx[iu, ju], "sy": sx[ju, iu], "sxx": sxx[iu, ju], "syy": sxx[ju, iu], "sxy": sxy[iu, ju],
    })


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every column pair over rows where both are present; NULL when
    either side is constant there.

    Values count from their column's minimum, so large ones with little spread keep
    their precision and a constant column has no variance at all.
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    data = attach_row(data, data.agg(*[F.min(c).alias(f"_low_{c}") for c in cols])).select(
        *[(F.col(c) - F.col(f"_low_{c}")).alias(c) for c in cols])
    sums = data.mapInPandas(_moments, MOMENT_SCHEMA).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]]
    )
    names = F.array(*[F.lit(c) for c in cols])
    cov = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    # What is left of a constant by rounding is no spread.
    spread = (vx > 1e-12 * F.col("n") * F.col("sxx")) & (vy > 1e-12 * F.col("n") * F.col("syy"))
    r = F.when(spread, cov / F.sqrt(vx) / F.sqrt(vy))
    return sums.select(
        names[F.col("i")].alias("feature_a"), names[F.col("j")].alias("feature_b"),
        F.col("n").cast("long").alias("n"), F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"),
    )


def correlated_pairs(matrix: DataFrame, min_abs: float = 0.75) -> DataFrame:
    return matrix.where(F.abs("r") > min_abs).select(
        "feature_a", "feature_b", F.round("r", 3).alias("r")
    ).orderBy(F.abs("r").desc(), "feature_a", "feature_b")


def feature_correlations(features: DataFrame, cols: list[str] | None = None,
                         min_abs: float = 0.75) -> DataFrame:
    """All feature pairs over closed deals with r, and a flag for |r| above the limit."""
    cols = cols or config.FEATURE_COLS
    closed = features.where(F.col("target_is_won").isNotNull())
    m = correlation_matrix(closed, cols)
    return m.select("feature_a", "feature_b", "n", "r", (F.abs("r") > min_abs).alias("strong"))
