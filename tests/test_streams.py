"""Streaming jobs give the same tables as their batch versions, in one batch or many."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from dealflow.operators.clean import clean_activities
from dealflow.plans import gold
from dealflow.sources.crm import read_raw
from dealflow.streaming.activities import run_activity_summary_stream
from dealflow.streaming.alerts import judge_batch


def assert_same(a, b):
    a = a.select(*b.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_activity_stream_in_several_batches(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    raw = read_raw(spark, small_dir, "crm_activities")
    # Arrival order by ingestion time, four files, one per trigger.
    raw.withColumn("_w", F.ntile(4).over(Window.orderBy("_ingested_at", "activity_id"))) \
        .write.partitionBy("_w").parquet(f"{work}/parts")
    os.makedirs(f"{work}/in")
    for i, f in enumerate(sorted(glob.glob(f"{work}/parts/_w=*/*.parquet"))):
        shutil.copy(f, f"{work}/in/{i:04d}.parquet")
    got = run_activity_summary_stream(spark, f"{work}/in", f"{work}/state", max_files_per_trigger=1)
    assert_same(got, gold.deal_activity_summary(spark, small_dir))


def test_rows_known_to_be_unique_are_cleaned_without_a_shuffle(spark, small_dir):
    raw = read_raw(spark, small_dir, "crm_activities").withColumn("activity_id", F.upper(F.trim("activity_id")))
    raw = raw.dropDuplicates(["activity_id"]).localCheckpoint()
    cleaned = clean_activities(raw, unique=True)
    assert "Exchange" not in cleaned._jdf.queryExecution().executedPlan().toString()
    assert_same(cleaned.drop("_loaded_at"), clean_activities(raw).drop("_loaded_at"))


def test_an_alert_batch_can_run_again(spark, tmp_path):
    columns = "opportunity_id string, scored_at string, number long, model_version string, win_probability double, top_negative_factors string"
    first = spark.createDataFrame([("a", "1", 1, "v1", 0.7, "f"), ("b", "1", 1, "v1", 0.3, "f"), (None, "1", 1, "v1", None, "f")], columns)
    second = spark.createDataFrame([("a", "2", 1, "v1", 0.2, "g"), ("a", "3", 1, "v1", 0.5, "g"), ("b", "2", 1, "v1", 0.1, "g")], columns)
    judge_batch(spark, first, 0, str(tmp_path))
    for _ in range(3):
        judge_batch(spark, second, 1, str(tmp_path))
        got = spark.read.parquet(f"{tmp_path}/judged/batch=1").where("alert").select("opportunity_id", "scored_at", "previous_probability")
        # The latest time of each deal is judged again with what follows it.
        assert sorted(tuple(r) for r in got.collect()) == [("a", "2", 0.7), ("b", "1", None)]


def test_deals_are_cleaned_once_for_all_marts(spark, small_dir):
    assert not any("crm_opportunities.parquet" in path for path in gold.mart_quality_checks(spark, small_dir).inputFiles())
