"""Feature jobs and profiles of the deal and feature tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow import config
from dealflow.operators import features as FE
from dealflow.operators import metrics as MT
from dealflow.operators import point_in_time as PIT
from dealflow.operators import profile as PF
from dealflow.operators import quality as Q
from dealflow.operators import reports as RP
from dealflow.plans.inputs import CrmInputs
from dealflow.session import store_folder


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deal assigned to train, test or score by year and outcome."""
    return CrmInputs(spark, data_dir).split


def deal_value_features(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Log amount, raw amount and amount relative to the client's mean closed deal."""
    i = CrmInputs(spark, data_dir, as_of)
    return FE.deal_value_features(i.opportunities, i.dim_account)


def discount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount as a fraction and its five-level risk score."""
    return FE.discount_features(CrmInputs(spark, data_dir).opportunities)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed integer codes for deal type, division and region."""
    return FE.category_codes(CrmInputs(spark, data_dir).opportunities)


def deal_velocity(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Division median days over this deal's days in funnel."""
    return FE.deal_velocity(CrmInputs(spark, data_dir, as_of).opportunities)


def deal_features(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """The feature table as a lazy frame (not written)."""
    return CrmInputs(spark, data_dir, as_of).features


def build_deal_features(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF,
                        features_dir: str | None = None) -> DataFrame:
    """Write the feature table partitioned by split, check it, and return it as written."""
    path = features_dir or f"{store_folder(spark, 'features', data_dir)}/ml_deal_features"
    CrmInputs(spark, data_dir, as_of).features.write.mode("overwrite").partitionBy("ml_split").parquet(path)
    written = spark.read.parquet(path)
    failed = Q.run_checks({"ml_deal_features": written}, Q.FEATURE_SUITE).where(F.col("failures") > 0)
    if not failed.isEmpty():
        raise ValueError(f"feature checks failed: {failed.collect()}")
    return written


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, outcomes and shares per split, with the lost-to-won ratio."""
    return PF.class_balance(CrmInputs(spark, data_dir).split)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weights per class: won rows weigh lost/won, lost rows one."""
    return MT.class_weights(CrmInputs(spark, data_dir).split)


def outcomes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won and lost counts per fiscal year."""
    return PF.outcomes_by_year(CrmInputs(spark, data_dir).opportunities)


def feature_signal(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Box-plot statistics of twelve features per outcome and the median gaps."""
    return PF.feature_signal(CrmInputs(spark, data_dir, as_of).features)


def null_report(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """NULL counts and percentages per column of the cleaned deals."""
    return PF.null_report(CrmInputs(spark, data_dir, as_of).opportunities)


def feature_correlations(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Pearson r of every model feature pair over closed deals, strong pairs flagged."""
    return PF.feature_correlations(CrmInputs(spark, data_dir, as_of).features)


def win_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate and closed deals by division and by agent seniority."""
    i = CrmInputs(spark, data_dir)
    return RP.win_rate_by_segment(i.opportunities, i.users)


def point_in_time_features(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Leak-free features of every deal as known on the day it entered Negotiation."""
    i = CrmInputs(spark, data_dir, as_of)
    raw = (i.raw(name) for name in ("crm_users", "crm_accounts", "crm_opportunity_line_items", "crm_opportunity_stage_history", "crm_activities"))
    return PIT.point_in_time_features(i.opportunities, i.stage_history, i.versions, *raw)
