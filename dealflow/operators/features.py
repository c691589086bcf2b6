"""Model features: the chronological split and the 34 numeric deal features.

The feature table is computed from the deal fact plus two small lookups (the
client's mean closed amount and each division's median days), so it adds no
shuffle of the large tables beyond what the fact already needs. The division
medians have one row per division, a proven bound, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions import columns as X
from dealflow.operators import rollups as R


def split_label(is_won="is_won", fiscal_year="fiscal_year", is_open="is_open"):
    """train / test / score by creation year and outcome; first match wins, else NULL."""
    won, year, open_ = X.col(is_won), X.col(fiscal_year), X.col(is_open)
    return (
        F.when(won.isNotNull() & (year <= config.TRAIN_LAST_YEAR), "train")
        .when(won.isNotNull() & (year > config.TRAIN_LAST_YEAR), "test")
        .when(open_ == 1, "score")
    )


def chronological_split(opps: DataFrame) -> DataFrame:
    return opps.select(
        "opportunity_id", "fiscal_year",
        split_label().alias("ml_split"),
        F.col("is_won").alias("target_is_won"),
    )


def deal_value_log(amount="amount"):
    return F.log(F.greatest(F.coalesce(X.col(amount), F.lit(0.0)), F.lit(0.0)) + 1.0)


def deal_value_features(opps: DataFrame, accounts_dim: DataFrame) -> DataFrame:
    a = accounts_dim.select(F.col("account_id").alias("_acc"), "avg_deal_value")
    j = opps.join(a, opps["account_id"] == a["_acc"], "left")
    return j.select(
        "opportunity_id",
        deal_value_log().alias("deal_value_log"),
        F.col("amount").alias("deal_value_raw"),
        X.safe_divide("amount", "avg_deal_value").alias("deal_size_relative_to_client_avg"),
    )


def discount_risk_score(pct="discount_pct"):
    """0 for none, then 1/2/3 up to 5, 15 and 25 percent, else 4."""
    p = F.coalesce(X.col(pct), F.lit(0.0))
    return (
        F.when(p == 0, 0).when(p <= 5, 1).when(p <= 15, 2).when(p <= 25, 3).otherwise(4)
    ).cast("int")


def discount_features(opps: DataFrame) -> DataFrame:
    return opps.select(
        "opportunity_id",
        (F.col("discount_pct") / 100.0).alias("discount_pct"),
        discount_risk_score().alias("discount_risk_score"),
    )


def category_code_columns():
    return [
        X.code_of("deal_type", config.DEAL_TYPE_CODES).alias("deal_type_encoded"),
        X.code_of("division", config.DIVISION_CODES).alias("division_encoded"),
        X.code_of("region", config.REGION_CODES).alias("region_encoded"),
    ]


def category_codes(opps: DataFrame) -> DataFrame:
    return opps.select("opportunity_id", *category_code_columns(), "is_renewal")


def with_velocity(deals: DataFrame, medians: DataFrame) -> DataFrame:
    """Attach ``deal_velocity_score`` = division median days / this deal's days."""
    m = F.broadcast(medians.select(F.col("division").alias("_div"), "median_days_to_close"))
    j = deals.join(m, deals["division"].eqNullSafe(m["_div"]), "left")
    return j.drop("_div").withColumn(
        "deal_velocity_score", X.safe_divide("median_days_to_close", "total_days_in_funnel")
    ).drop("median_days_to_close")


def deal_velocity(opps: DataFrame) -> DataFrame:
    medians = R.division_median_days(opps)
    return with_velocity(opps.select("opportunity_id", "division", "total_days_in_funnel"), medians)


def deal_features(fact: DataFrame, accounts_dim: DataFrame) -> DataFrame:
    """The feature table: ids, split, target and 34 numeric features per deal."""
    medians = fact.where(F.col("is_won").isNotNull() & (F.col("total_days_in_funnel") > 0)).groupBy(
        "division").agg(F.median(F.col("total_days_in_funnel").cast("double")).alias("median_days_to_close"))
    a = accounts_dim.select(
        F.col("account_id").alias("_acc"), "account_tier", F.col("avg_deal_value").alias("_client_avg")
    )
    f = with_velocity(fact, medians).join(a, fact["account_id"] == a["_acc"], "left")
    return f.select(
        "opportunity_id", "opportunity_sk", "fiscal_year", "fiscal_quarter",
        split_label().alias("ml_split"),
        F.col("is_won").alias("target_is_won"),
        deal_value_log().alias("deal_value_log"),
        F.col("amount").alias("deal_value_raw"),
        (F.col("discount_pct") / 100.0).alias("discount_pct"),
        discount_risk_score().alias("discount_risk_score"),
        X.safe_divide("amount", "_client_avg").alias("deal_size_relative_to_client_avg"),
        *category_code_columns(),
        "is_renewal",
        "total_days_in_funnel", "days_in_negotiation_stage", "days_in_opportunity_stage",
        F.month("created_date").alias("created_month"),
        "is_fiscal_quarter_end_period",
        "line_item_count", "deal_complexity_score", "has_usage_rights", "has_minimum_guarantee",
        "deal_velocity_score",
        "agent_trailing_12m_win_rate", "agent_seniority_level", "agent_current_open_deals",
        "agent_win_rate_this_division", "is_vertical_specialist",
        "client_win_rate", "client_is_new", "client_days_since_last_deal",
        F.coalesce(F.col("account_tier"), F.lit(config.DEFAULTS["account_tier"])).alias("account_tier"),
        "total_activities", "days_since_last_activity", "engagement_score", "positive_activity_ratio",
        "stage_regression_count", "contract_revision_count",
        F.current_timestamp().alias("_loaded_at"),
    )
