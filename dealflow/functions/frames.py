"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (global totals, a median) to every row.

    The one-row side is broadcast and matched on a constant key, so the large
    side is neither shuffled nor multiplied.
    """
    right = one_row.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(right), "_one").drop("_one")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def empty_frame(spark, schema) -> DataFrame:
    """An empty frame of ``schema`` planned entirely in the JVM (no Python-backed
    partitions, so no Python workers start when it is read)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_rank(df: DataFrame, name: str, share: str, ties: str, steps: int = 1000) -> DataFrame:
    """Number the rows from 1, greatest ``share`` (a number from 0 to 1) first, then by ``ties``.

    Rows are ranked within narrow ranges of ``share``, in many tasks, and each
    range starts after the rows of all higher ones. Only the ranges' counts, at
    most ``steps`` + 1 of them, are ordered in one place.
    """
    span: Column = F.floor(F.col(share) * steps)
    before = Window.orderBy(F.desc_nulls_last("_range")).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(span.alias("_range")).agg(F.count(F.lit(1)).alias("_n")).select(
        F.coalesce("_range", F.lit(-1)).alias("_range"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(F.desc_nulls_last(share), F.asc(ties))
    ranged = df.withColumn("_range", F.coalesce(span, F.lit(-1)))
    return ranged.join(F.broadcast(starts), "_range").withColumn(
        name, (F.row_number().over(within) + F.col("_before")).cast("int")).drop("_range", "_before")
