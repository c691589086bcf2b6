"""Training, scoring and explanation jobs of the win classifier.

The feature table is written once (partitioned by split) and read back, which
cuts lineage before the iterative training; models, thresholds and metrics
live in a versioned registry under the shared folder, and each scoring run is
appended to a history partitioned by run date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow import config
from dealflow.functions import columns as X
from dealflow.functions.frames import attach_row
from dealflow.operators import explain as EX
from dealflow.operators import marts as M
from dealflow.operators import metrics as MT
from dealflow.operators import model as MD
from dealflow.plans import featureset
from dealflow.plans.evaluation import scoring_summary_of
from dealflow.plans.inputs import CrmInputs
from dealflow.session import run_folder, store_folder
from dealflow.sources.crm import CRM_TABLES, table_path
from dealflow.sources.files import append_history, csv_roundtrip, files_version

FEATURES = config.FEATURE_COLS


def registry(spark: SparkSession, data_dir: str) -> str:
    return store_folder(spark, "models", data_dir)


def feature_table(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """The written feature table of this data folder as it is now.

    The folder is named for the raw files' version and ``as_of``, so a change to
    any of them builds the features anew, while the jobs of one run share them.
    """
    version = files_version(spark, [table_path(data_dir, name) for name in CRM_TABLES])
    path = f"{store_folder(spark, 'features', data_dir)}/{as_of}-{version}"
    fs, p = MD.hadoop_fs(spark, f"{path}/_SUCCESS")
    if not fs.exists(p):
        featureset.build_deal_features(spark, data_dir, as_of, features_dir=path)
    return spark.read.parquet(path)


def train_and_register(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> int:
    """Fit on the training years, stop early and tune the threshold on the last training
    year, evaluate on the test years, and save model, threshold and metrics."""
    feats = feature_table(spark, data_dir, as_of)
    train = feats.where(F.col("ml_split") == "train")
    valid_year = train.agg(F.max("fiscal_year")).first()[0]
    fit_set = train.where(F.col("fiscal_year") < valid_year)
    valid = train.where(F.col("fiscal_year") == valid_year).withColumn(
        "label", F.col("target_is_won").cast("double"))
    result = MD.fit_early_stopping(fit_set, valid, FEATURES)

    v_scored = MD.predict_proba(result.model, valid).select(F.col("win_probability").alias("p"),
                                                            F.col("target_is_won").alias("y"))
    chosen = MT.best_threshold(MT.threshold_sweep(v_scored)).select("chosen_threshold")
    threshold = chosen.first()[0]
    threshold = config.DEFAULT_THRESHOLD if threshold is None else float(threshold)

    test = MD.predict_proba(result.model, feats.where(F.col("ml_split") == "test")).select(
        F.col("win_probability").alias("p"), F.col("target_is_won").alias("y"))
    auc = MT.roc_auc(test).select(F.col("auc").alias("test_auc"))
    loss = MT.log_loss(test).select(F.col("log_loss").alias("test_log_loss"))
    counts = MT.confusion_counts(test, threshold)
    losses = F.array(*[F.lit(float(v)) for v in result.losses])
    meta = attach_row(attach_row(auc, loss), counts).select(
        F.lit(threshold).alias("threshold"),
        F.array(*[F.lit(c) for c in FEATURES]).alias("features"),
        F.lit(result.best_round).alias("best_round"),
        losses.alias("val_losses"),
        F.lit(float(result.losses[result.best_round - 1])).alias("val_log_loss"),
        "test_auc", "test_log_loss", "tp", "fp", "fn", "tn",
        F.current_timestamp().alias("trained_at"),
    )
    return MD.save_version(spark, registry(spark, data_dir), result.model, meta)


def ensure_model(spark: SparkSession, data_dir: str):
    """The latest saved model of this data folder, training one first when none exists."""
    reg = registry(spark, data_dir)
    if not MD.list_versions(spark, reg):
        train_and_register(spark, data_dir)
    v, model, meta = MD.latest_version(spark, reg)
    return v, model, meta, f"{reg}/v{v}/model"


def train_win_model(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Train a new model version and return its predictions on the test years."""
    v = train_and_register(spark, data_dir, as_of)
    _, model, meta = MD.latest_version(spark, registry(spark, data_dir))
    test = feature_table(spark, data_dir, as_of).where(F.col("ml_split") == "test")
    scored = attach_row(MD.predict_proba(model, test), meta.select("threshold"))
    return scored.select(
        "opportunity_id", "win_probability",
        (F.col("win_probability") >= F.col("threshold")).alias("win_predicted"),
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation log loss after each round of the latest model's search, and its best round."""
    _, _, meta, _ = ensure_model(spark, data_dir)
    return meta.select(F.posexplode("val_losses").alias("_r", "val_log_loss"), "best_round").select(
        (F.col("_r") + 1).cast("int").alias("round"), "val_log_loss", F.col("best_round").cast("int"))


def _explain(spark, model, path, rows: DataFrame) -> DataFrame:
    return EX.shap_values(spark, model, path, rows)


def shap_values(spark: SparkSession, data_dir: str, split: str = "score") -> DataFrame:
    """Exact attributions of the latest model for the deals of one split."""
    _, model, _, path = ensure_model(spark, data_dir)
    rows = feature_table(spark, data_dir).where(F.col("ml_split") == split)
    return _explain(spark, model, path, rows)


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features ranked by mean absolute attribution over the test deals."""
    return EX.global_importance(shap_values(spark, data_dir, "test"), FEATURES)


def shap_detail(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Values and signed contributions of the leading features for every test deal."""
    path = run_folder(spark, "attributions")
    shap_values(spark, data_dir, "test").write.parquet(path)  # read twice, for the ranks and the rows
    return EX.shap_detail(spark.read.parquet(path), feature_table(spark, data_dir), FEATURES, top)


def shap_waterfall(spark: SparkSession, data_dir: str, ids=None, top: int = 15) -> DataFrame:
    """Waterfall steps of selected deals (default: the two explanation examples)."""
    _, model, _, path = ensure_model(spark, data_dir)
    feats = feature_table(spark, data_dir)
    if ids is None:
        sel = MT.pick_examples(CrmInputs(spark, data_dir).backtest).select(F.col("opportunity_id").alias("_id"))
    else:
        sel = spark.createDataFrame([(i,) for i in ids], "_id string").select(X.norm_id("_id").alias("_id"))
    rows = feats.join(F.broadcast(sel), feats["opportunity_id"] == sel["_id"], "left_semi")
    return EX.shap_waterfall(_explain(spark, model, path, rows), FEATURES, top)


PREDICTION_SCHEMA_COLS = [
    "opportunity_id", "prediction_date", "model_version", "win_probability", "win_predicted",
    "probability_band", "top_positive_factors", "top_negative_factors", "scored_at",
]


def score_deals(spark: SparkSession, model, model_path: str, meta: DataFrame, version: int,
                rows: DataFrame, as_of: _dt.date) -> DataFrame:
    """Prediction rows for ``rows``: rounded probability, flag and band from the unrounded
    value, top factors from the attributions, run time at whole seconds."""
    scored = MD.predict_proba(model, rows).select("opportunity_id", "win_probability")
    shap = _explain(spark, model, model_path, rows).select(F.col("opportunity_id").alias("_sid"), "shap")
    j = scored.join(shap, scored["opportunity_id"] == shap["_sid"], "left")
    j = attach_row(j, meta.select("threshold"))
    p = F.col("win_probability")
    run_time = F.date_trunc("second", F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())).cast("timestamp_ntz")
    return j.select(
        "opportunity_id",
        X.as_of_lit(as_of).alias("prediction_date"),
        F.lit(f"v{version}").alias("model_version"),
        F.bround(p, 6).alias("win_probability"),
        (p >= F.col("threshold")).alias("win_predicted"),
        X.probability_band(p).alias("probability_band"),
        EX.top_factors("shap", FEATURES, 3, True).alias("top_positive_factors"),
        EX.top_factors("shap", FEATURES, 3, False).alias("top_negative_factors"),
        run_time.alias("scored_at"),
    )


def history_path(spark: SparkSession, data_dir: str) -> str:
    return f"{store_folder(spark, 'predictions', data_dir)}/ml_predictions"


def score_open_deals(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF,
                     train_if_missing: bool = False) -> DataFrame:
    """Score every open deal with the latest model, append the run to the history,
    export it as CSV and write its band summary; returns the run's rows.

    Fails if no model or no threshold is saved, unless ``train_if_missing``."""
    reg = registry(spark, data_dir)
    if train_if_missing and not MD.list_versions(spark, reg):
        train_and_register(spark, data_dir, as_of)
    if not MD.list_versions(spark, reg):
        raise ValueError(f"no model is saved for {data_dir}; train one first")
    version, model, meta = MD.latest_version(spark, reg)
    if meta.where(F.col("threshold").isNotNull()).isEmpty():
        raise ValueError(f"model v{version} has no saved threshold")
    rows = feature_table(spark, data_dir, as_of).where(F.col("ml_split") == "score")
    run = score_deals(spark, model, f"{reg}/v{version}/model", meta, version, rows, as_of)
    out = run_folder(spark, "scoring")
    run.write.mode("overwrite").parquet(f"{out}/run")
    written = spark.read.parquet(f"{out}/run")
    append_history(written, history_path(spark, data_dir))
    csv_roundtrip(written, f"{out}/csv")
    scoring_summary_of(written).write.mode("overwrite").parquet(f"{out}/summary")
    return written


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every open deal, after training a model if none is saved yet."""
    return score_open_deals(spark, data_dir, train_if_missing=True)


def daily_refresh(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """The daily run: ingest, clean, build marts and features, score open deals,
    append predictions and publish the deal fact with each deal's latest score."""
    from dealflow.plans import gold, silver

    silver.ingest_raw_crm(spark, data_dir).collect()
    silver.build_silver_layer(spark, data_dir, as_of).collect()
    gold.build_star_schema(spark, data_dir, as_of).collect()
    score_open_deals(spark, data_dir, as_of, train_if_missing=True)
    i = CrmInputs(spark, data_dir, as_of)
    history = i.ml_history.unionByName(spark.read.parquet(history_path(spark, data_dir)).select(*PREDICTION_SCHEMA_COLS))
    fact = spark.read.parquet(f"{store_folder(spark, 'gold', data_dir)}/fact_opportunities")
    published = M.fact_opportunities_scored(fact, M.latest_predictions(history))
    path = f"{store_folder(spark, 'gold', data_dir)}/fact_opportunities_scored"
    published.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
