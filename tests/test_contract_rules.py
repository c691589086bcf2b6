"""Rules that small, hand-made rows decide."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from dealflow.operators import profile, reports
from dealflow.plans import modeling
from dealflow.sources.crm import read_csv_extract


def test_features_follow_the_raw_files(spark, small_dir, tmp_path):
    folder = tmp_path / "crm"
    folder.mkdir()
    for name in os.listdir(small_dir):
        if name.startswith(("crm_", "ml_", "llm_")):
            (folder / name).symlink_to(os.path.join(small_dir, name))
    before = modeling.feature_table(spark, str(folder)).where("ml_split = 'score'")
    one = before.select("opportunity_id").first()[0]
    deals = spark.read.parquet(f"{small_dir}/crm_opportunities.parquet")
    # A made-up open deal: a copy of one under a new id.
    new = deals.where(F.upper(F.trim("opportunity_id")) == one).withColumn("opportunity_id", F.lit("OPP-NEW"))
    deals.unionByName(new).write.parquet(str(tmp_path / "deals"))
    (folder / "crm_opportunities.parquet").unlink()
    shutil.move(tmp_path / "deals", folder / "crm_opportunities.parquet")
    after = modeling.feature_table(spark, str(folder)).where("ml_split = 'score'")
    assert {r[0] for r in after.select("opportunity_id").collect()} == {r[0] for r in before.select("opportunity_id").collect()} | {"OPP-NEW"}


def test_csv_values_that_do_not_fit_are_null(spark, tmp_path):
    (tmp_path / "crm_users.csv").write_text("user_id,seniority_level,is_active\nU1,2.0,1\nU2,n/a,\nU3,2.5,0\n")
    got = read_csv_extract(spark, str(tmp_path / "crm_users.csv"), "crm_users").select("user_id", "seniority_level", "is_active").collect()
    assert sorted(map(tuple, got)) == [("U1", 2, 1), ("U2", None, None), ("U3", None, 0)]


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 4.0)], "a double, b double")
    assert [r["r"] for r in profile.correlation_matrix(df, ["a", "b"]).collect()] == [None]


def test_stage_of_a_prediction_may_be_unknown(spark):
    day = dt.date(2024, 1, 2)
    predictions = spark.createDataFrame(
        [("D1", day, dt.datetime(2024, 1, 2, 5), "v1", 0.5)],
        "opportunity_id string, prediction_date date, scored_at timestamp_ntz, model_version string, win_probability double")
    history = spark.createDataFrame(
        [("D1", "H1", "Lead", 1, dt.date(2024, 1, 1)), ("D1", "H2", None, None, day)],
        "opportunity_id string, stage_history_id string, to_stage string, stage_order int, stage_entered_date date")
    assert [r["stage"] for r in reports.probability_history(predictions, history).collect()] == [None]
