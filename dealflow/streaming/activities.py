"""Per-deal activity summary maintained continuously from a stream of activity rows.

State is kept in three bucketed tables under one folder:

* the current winning version of every activity id, bucketed by activity id,
  to find what a newly arrived version replaces;
* the same winners bucketed by deal, to re-read one deal's activities;
* the summary, bucketed by deal.

For each micro-batch the new winners are found against the stored ones, both
winner tables are rewritten only in the buckets they touch, and the summary is
recomputed for exactly the deals that gained or lost an activity, with the
same cleaning and summary code as the batch job. Late and repeated rows are
therefore absorbed exactly, and the result does not depend on batch
boundaries; the stream's checkpoint lets a stopped query resume.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions import columns as X
from dealflow.functions.frames import empty_frame
from dealflow.operators.clean import clean_activities
from dealflow.operators.rollups import deal_activity_summary
from dealflow.sources.crm import RAW_SCHEMAS
from dealflow.streaming.upsert import BUCKET, MARKER, bucket_of, finish_switches, read_buckets, read_table, replace_buckets, \
    table_exists

BUCKETS = 64
RAW_COLS = [f.name for f in RAW_SCHEMAS["crm_activities"].fields]


def _on(left: DataFrame, keys: DataFrame, col: str, how: str) -> DataFrame:
    """Semi or anti join on one key column, NULL matching NULL."""
    r = keys.select(F.col(col).alias("_k")).distinct()
    return left.join(r, left[col].eqNullSafe(r["_k"]), how)


def process_batch(spark: SparkSession, batch: DataFrame, root: str, as_of: _dt.date = config.AS_OF,
                  buckets: int = BUCKETS) -> None:
    by_act, by_deal, summary = f"{root}/winners_by_activity", f"{root}/winners_by_deal", f"{root}/summary"
    staging = f"{root}/staging"
    for table in (by_deal, summary, by_act):
        finish_switches(spark, table, staging)
    b = batch.select(*RAW_COLS, X.norm_id("activity_id").alias("_aid"), X.norm_id("opportunity_id").alias("_deal"))
    b = b.withColumn(BUCKET, bucket_of("_aid", buckets)).withColumn(MARKER, F.lit(None).cast("boolean"))
    touched_a = b.select(BUCKET).distinct()
    stored_a = read_buckets(spark, by_act, touched_a, b.schema)
    # One aggregation per activity id over the stored winners of the touched buckets and
    # the batch: the winner is the greatest row under the cleaning order (max of a struct of
    # the valid activity date and the raw values in table order, NULL lowest, as in the
    # cleaner); it also records whether the batch had the id and which deal the stored
    # winner belonged to.
    both = stored_a.withColumn("_src", F.lit(0)).unionByName(b.withColumn("_src", F.lit(1)))
    payload = [*RAW_COLS, "_deal", BUCKET]
    winners = both.groupBy("_aid").agg(
        F.max(F.struct(X.parse_date("activity_date").alias("_day"), *payload)).alias("_b"),
        F.max("_src").alias("_new"),
        F.max(F.when(F.col("_src") == 0, F.struct(F.col("_deal").alias("d")))).alias("_old"),
    ).select("_aid", *[F.col("_b").getField(c).alias(c) for c in payload], "_new", "_old")

    snap = f"{staging}/{uuid.uuid4().hex}"
    winners.write.parquet(f"{snap}/winners")
    winners = spark.read.parquet(f"{snap}/winners")
    best = winners.where(F.col("_new") == 1).select(*RAW_COLS, "_aid", "_deal")
    ids = best.select("_aid")
    old_deals = winners.where((F.col("_new") == 1) & F.col("_old").isNotNull()).select(
        F.col("_old.d").alias("_deal")).distinct()

    affected = old_deals.unionByName(best.select("_deal")).distinct()
    touched_d = affected.select(bucket_of("_deal", buckets).alias(BUCKET)).distinct()
    deal_schema = best.withColumn(BUCKET, F.lit(0)).withColumn(MARKER, F.lit(None).cast("boolean")).schema
    stored_d = read_buckets(spark, by_deal, touched_d, deal_schema)
    content_d = _on(stored_d, ids, "_aid", "left_anti").drop(MARKER).unionByName(
        best.withColumn(BUCKET, bucket_of("_deal", buckets)))
    replace_buckets(spark, by_deal, content_d, touched_d, staging)

    current = spark.read.parquet(by_deal).where(F.col(MARKER).isNull()).join(
        F.broadcast(touched_d), BUCKET, "left_semi")
    current = _on(current, affected, "_deal", "left_semi")
    fresh = deal_activity_summary(clean_activities(current.select(*RAW_COLS), unique=True), as_of)
    fresh = fresh.withColumn(BUCKET, bucket_of("opportunity_id", buckets))
    summary_schema = fresh.withColumn(MARKER, F.lit(None).cast("boolean")).schema
    stored_s = read_buckets(spark, summary, touched_d, summary_schema)
    gone = affected.select(F.col("_deal").alias("opportunity_id"))
    content_s = _on(stored_s, gone, "opportunity_id", "left_anti").drop(MARKER).unionByName(fresh)
    replace_buckets(spark, summary, content_s, touched_d, staging)

    # Last, because it tells which deal an activity belonged to before: after a stop, the
    # replayed batch must still find that deal. Every id of the touched buckets is in
    # ``winners``, so they are the buckets' new content.
    replace_buckets(spark, by_act, winners.select(*RAW_COLS, "_aid", "_deal", BUCKET), touched_a, staging)


def run_activity_summary_stream(spark: SparkSession, source: str, root: str, as_of: _dt.date = config.AS_OF,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available file of ``source`` and return the per-deal summary."""
    checkpoint = f"{root}/checkpoint"
    reader = spark.readStream.schema(RAW_SCHEMAS["crm_activities"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        process_batch(batch.sparkSession, batch, root, as_of)

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    path = f"{root}/summary"
    if not table_exists(spark, path):
        empty = empty_frame(spark, RAW_SCHEMAS["crm_activities"])
        return deal_activity_summary(clean_activities(empty), as_of)
    return read_table(spark, path)
