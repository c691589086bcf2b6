"""Incremental merge of raw deal extracts into the cleaned deal table.

The table keeps the winning raw version of every normalized deal id (bucketed
by id) plus the time it last changed. A batch replaces a stored version only
when it would win the cleaning layer's dedup; on a tie the stored row stays,
so re-merging a batch changes nothing, not even the change time. The cleaned
view is the cleaning code applied to the stored winners.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions import columns as X
from dealflow.operators.clean import clean_opportunities
from dealflow.sources.crm import RAW_SCHEMAS
from dealflow.streaming.upsert import merge_best, read_table

BUCKETS = 64
RAW_COLS = [f.name for f in RAW_SCHEMAS["crm_opportunities"].fields]
OUTPUT_COLS = [
    "opportunity_id", "account_id", "owner_user_id", "division", "stage", "amount", "discount_pct",
    "created_date", "close_date_actual", "is_won", "is_open", "total_days_in_funnel",
]


def merge_opportunity_batch(spark: SparkSession, batch: DataFrame, target: str, staging: str,
                            buckets: int = BUCKETS) -> None:
    rows = batch.select(*RAW_COLS).select(
        *RAW_COLS, X.norm_id("opportunity_id").alias("_oid"), F.current_timestamp().alias("_changed_at"),
    )
    order = [X.parse_date("created_date")] + [F.col(c) for c in RAW_COLS]
    merge_best(spark, target, rows, "_oid", order, buckets, staging)


def merged_opportunities(spark: SparkSession, target: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """The cleaned deals of the merged table, with the time each last changed as ``_loaded_at``."""
    winners = read_table(spark, target)
    cleaned = clean_opportunities(winners.select(*RAW_COLS, "_changed_at"), as_of, F.col("_changed_at"))
    return cleaned.select(*OUTPUT_COLS, "_loaded_at")


def merge_opportunity_updates(spark: SparkSession, batches: list[DataFrame], root: str,
                              as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Merge raw deal batches in the given order and return the cleaned result."""
    target, staging = f"{root}/opportunities", f"{root}/staging"
    for b in batches:
        merge_opportunity_batch(spark, b, target, staging)
    return merged_opportunities(spark, target, as_of)
