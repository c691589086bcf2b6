"""Latest classifier prediction per deal, maintained from a stream of scoring runs.

Each micro-batch is upserted into a bucketed table keyed by the normalized
deal id; a row replaces the stored one only when it ranks higher (later
scored_at, then higher numeric model version, then greater probability), so
replays and any batching give the same table. Progress lives in the stream's
checkpoint, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions import columns as X
from dealflow.functions.frames import empty_frame
from dealflow.operators.marts import PREDICTION_COLS, prediction_rank
from dealflow.sources.crm import RAW_SCHEMAS
from dealflow.streaming.upsert import merge_best, read_table, table_exists

BUCKETS = 64


def upsert_predictions(spark: SparkSession, batch: DataFrame, target: str, staging: str,
                       buckets: int = BUCKETS) -> None:
    rows = batch.withColumn("opportunity_id", X.norm_id("opportunity_id")).select(*PREDICTION_COLS, "scored_at")
    merge_best(spark, target, rows, "opportunity_id", prediction_rank(), buckets, staging)


def run_latest_predictions_stream(spark: SparkSession, source: str, root: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available file of ``source`` (a folder or file of scoring runs) and
    return the latest-prediction table."""
    target, staging, checkpoint = f"{root}/latest", f"{root}/staging", f"{root}/checkpoint"
    reader = spark.readStream.schema(RAW_SCHEMAS["ml_predictions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_predictions(batch.sparkSession, batch, target, staging)

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not table_exists(spark, target):
        return empty_frame(spark, RAW_SCHEMAS["ml_predictions"]).withColumnRenamed("scored_at", "last_scored_at")
    return read_table(spark, target).select(*PREDICTION_COLS, F.col("scored_at").alias("last_scored_at"))
