"""Alerts for deals whose win probability falls into the LOW band, from a stream of scoring runs.

Each deal keeps a small state: its scores at the latest time seen and the one
before them. A batch may end between two scores of one time, or between a row and
its repetition, so the latest time is judged again whenever more of it comes.
The sink keeps every judgement under its batch, and the last one of a deal and
time counts. A batch that runs again after a stop replaces its own output: a
deal's state names the batch that changed it last and holds what was there before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions import columns as X
from dealflow.functions.frames import empty_frame
from dealflow.sources.crm import RAW_SCHEMAS
from dealflow.streaming.upsert import BUCKET, MARKER, finish_switches, read_buckets, replace_buckets, table_exists, with_bucket

BUCKETS = 64
#: Times travel as text of this form, which sorts like the times themselves.
TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JUDGED = ("opportunity_id string, scored_at string, number long, model_version string, win_probability double, "
          "top_negative_factors string, previous_probability double, alert boolean")
#: A deal's latest time, its scores then, and the probability before them.
HELD = ("struct<latest: string, before: double, scores: array<struct<number: bigint, model_version: string, "
        "win_probability: double, top_negative_factors: string>>>")


def judge(scores: DataFrame, held: DataFrame, low: float) -> DataFrame:
    """Distinct scores of each deal, with the score before it and whether it is a fall below ``low``.

    ``held`` (opportunity_id, held) is what the deals' states hold. Its scores are
    judged again with the new ones; what is older has been judged for good.
    """
    again = held.select("opportunity_id", F.col("held.latest").alias("scored_at"), F.col("held.latest").alias("latest"),
                        F.col("held.before").alias("before"), F.inline("held.scores"))
    rows = scores.withColumns({"latest": F.lit(None).cast("string"), "before": F.lit(None).cast("double")}).unionByName(again)
    deal = Window.partitionBy("opportunity_id")
    rows = rows.withColumns({c: F.max(c).over(deal) for c in ("latest", "before")}).where("scored_at >= coalesce(latest, '')")
    same = Window.partitionBy("opportunity_id", "scored_at", "model_version").orderBy("win_probability", "top_negative_factors")
    rows = rows.withColumn("_copy", F.row_number().over(same)).where("_copy = 1")
    order = deal.orderBy("scored_at", "number", "model_version")
    previous = F.when(F.row_number().over(order) == 1, F.col("before")).otherwise(F.lag("win_probability").over(order))
    is_low, was_low = (F.coalesce(F.col(c) < low, F.lit(False)) for c in ("win_probability", "previous_probability"))
    return rows.withColumn("previous_probability", previous).select(
        "opportunity_id", "scored_at", "number", "model_version", "win_probability", "top_negative_factors",
        "previous_probability", (is_low & ~was_low).alias("alert"))


def latest_scores(judged: DataFrame) -> DataFrame:
    """What each deal's state holds after its scores were ``judged``: opportunity_id, now."""
    last = judged.withColumn("latest", F.max("scored_at").over(Window.partitionBy("opportunity_id"))).where("scored_at = latest")
    return last.groupBy("opportunity_id").agg(
        F.max("latest").alias("latest"), F.min_by("previous_probability", F.struct("number", "model_version")).alias("before"),
        F.collect_list(F.struct("number", "model_version", "win_probability", "top_negative_factors")).alias("scores"),
    ).select("opportunity_id", F.struct("latest", "before", "scores").cast(HELD).alias("now"))


def judge_batch(spark: SparkSession, scores: DataFrame, batch_id: int, root: str) -> None:
    """Write the judgements of one batch, then the states of its deals. Running a batch again changes nothing."""
    states, staging, target = f"{root}/states", f"{root}/staging", f"{root}/judged/batch={batch_id}"
    finish_switches(spark, states, staging)
    touched = with_bucket(scores.select("opportunity_id"), "opportunity_id", BUCKETS).select(BUCKET).distinct()
    schema = with_bucket(spark.range(0).select(
        F.lit(None).cast("string").alias("opportunity_id"), F.lit(None).cast("long").alias("batch"),
        F.lit(None).cast(HELD).alias("now"), F.lit(None).cast(HELD).alias("was")), "opportunity_id", BUCKETS).schema
    stored = read_buckets(spark, states, touched, schema).withColumn("held", F.when(F.col("batch") < batch_id, F.col("now")).otherwise(F.col("was")))
    judge(scores, stored.select("opportunity_id", "held"), config.BAND_MEDIUM).write.mode("overwrite").parquet(target)

    none = F.lit(None).cast(HELD)
    fresh = latest_scores(spark.read.schema(JUDGED).parquet(target)).select(
        "opportunity_id", F.lit(batch_id).cast("long").alias("batch"), "now", none.alias("was"), none.alias("held"), F.lit(True).alias("_new"))
    both = stored.select("opportunity_id", "batch", "now", "was", "held", F.lit(False).alias("_new")).unionByName(fresh)
    merged = both.groupBy("opportunity_id").agg(
        F.max_by(F.struct("batch", "now", "was"), "_new").alias("_state"), F.max("_new").alias("_new"), F.first("held", ignorenulls=True).alias("_held"))
    content = merged.select("opportunity_id", "_state.batch", "_state.now", F.when(F.col("_new"), F.col("_held")).otherwise(F.col("_state.was")).alias("was"))
    replace_buckets(spark, states, with_bucket(content, "opportunity_id", BUCKETS).drop(MARKER), touched, staging)


def run_risk_alert_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge every score of ``source`` that is not judged yet, and return all alerts.

    Files are expected in the order of ``scored_at``. Progress is kept below ``root``.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["ml_predictions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scores = reader.parquet(source).select(
        X.norm_id("opportunity_id").alias("opportunity_id"), F.date_format("scored_at", TIME).alias("scored_at"),
        X.model_version_number("model_version").cast("long").alias("number"), "model_version",
        F.nanvl("win_probability", F.lit(None).cast("double")).alias("win_probability"), "top_negative_factors")
    target = f"{root}/judged"

    def follow(batch: DataFrame, batch_id: int) -> None:
        judge_batch(batch.sparkSession, batch, batch_id, root)

    query = (scores.writeStream.foreachBatch(follow).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not table_exists(spark, target):
        found = empty_frame(spark, spark.range(0).select(F.from_json(F.lit(""), f"{JUDGED}, batch int").alias("r")).select("r.*").schema)
    else:
        found = spark.read.schema(f"{JUDGED}, batch int").parquet(target)
    # Only the latest time of a batch can come up again, in later batches.
    last = found.groupBy("opportunity_id", "scored_at").agg(F.max("batch").alias("batch"))
    return found.where("alert").join(last, ["opportunity_id", "scored_at", "batch"], "left_semi").select(
        "opportunity_id", F.to_timestamp_ntz("scored_at", F.lit(TIME)).alias("scored_at"), "model_version", "win_probability",
        "previous_probability", "top_negative_factors")


def with_agents(alerts: DataFrame, deals: DataFrame) -> DataFrame:
    """Add each deal's agent, NULL for an unknown deal."""
    owners = deals.select("opportunity_id", F.col("owner_user_id").alias("agent_id"))
    return alerts.join(owners, "opportunity_id", "left").select(
        "opportunity_id", "scored_at", "model_version", "win_probability", "previous_probability", "agent_id", "top_negative_factors")
