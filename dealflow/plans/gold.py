"""Silver rollups and the gold star schema, per data folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions.frames import union_all
from dealflow.operators import marts as M
from dealflow.operators import quality as Q
from dealflow.operators import rollups as R
from dealflow.plans.inputs import CrmInputs
from dealflow.session import run_folder, store_folder


def agent_performance(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Per agent with a closed deal: counts, overall, trailing and per-division win rates."""
    return CrmInputs(spark, data_dir, as_of).agent_performance


def client_deal_history(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Per client with a closed deal: counts, value, recency and most common division and region."""
    return CrmInputs(spark, data_dir, as_of).client_history


def deal_activity_summary(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Per deal with activities: counts, outcome mix, silence and recent engagement."""
    return CrmInputs(spark, data_dir, as_of).activity_summary


def deal_line_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal with lines: counts, complexity, amounts, discounts and clause flags."""
    return R.deal_line_item_summary(CrmInputs(spark, data_dir).line_items)


def deal_stage_durations(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Per deal with transitions: days in each open stage and regressions."""
    return R.deal_stage_durations(CrmInputs(spark, data_dir, as_of).stage_history)


def division_median_days(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Exact median funnel days per division over closed deals."""
    return R.division_median_days(CrmInputs(spark, data_dir, as_of).opportunities)


def account_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's latest activity date through its deals."""
    i = CrmInputs(spark, data_dir)
    return R.account_last_activity(i.accounts, i.opportunities, i.activities)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key names no parent row."""
    i = CrmInputs(spark, data_dir)
    return Q.orphan_references(i.opportunities, i.accounts, i.users, {
        "stg_crm_line_items": (i.line_items, "line_item_id"),
        "stg_crm_stage_history": (i.stage_history, "stage_history_id"),
        "stg_crm_activities": (i.activities, "activity_id"),
        "stg_crm_contracts": (i.contracts, "contract_id"),
    })


def open_deal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open deals and amount per owner and per account."""
    return R.open_deal_counts(CrmInputs(spark, data_dir).opportunities)


def dim_account(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Account dimension with closed-deal history."""
    return CrmInputs(spark, data_dir, as_of).dim_account


def dim_user(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Agent dimension with full name and performance figures."""
    return CrmInputs(spark, data_dir, as_of).dim_user


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension."""
    return M.dim_product(CrmInputs(spark, data_dir).products)


def fact_opportunities(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Deal fact: one row per cleaned deal with agent, client, activity, line and stage context."""
    return CrmInputs(spark, data_dir, as_of).fact


def fact_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line fact with keys and deal context; lines of unknown deals kept."""
    i = CrmInputs(spark, data_dir)
    return M.fact_line_items(i.line_items, i.opportunities)


def fact_stage_history(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Transition fact with keys, entry-date key and deal context."""
    i = CrmInputs(spark, data_dir, as_of)
    return M.fact_stage_history(i.stage_history, i.opportunities)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest classifier prediction per deal from the scoring history."""
    return CrmInputs(spark, data_dir).latest


def fact_opportunities_scored(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """The deal fact with each deal's latest classifier prediction."""
    i = CrmInputs(spark, data_dir, as_of)
    return M.fact_opportunities_scored(i.fact, i.latest)


def build_star_schema(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF,
                      gold_dir: str | None = None) -> DataFrame:
    """Write the four dimensions and three facts, check their keys, report row counts.

    The deal fact is written once and read back as the source of the child
    facts' deal context, so it is computed a single time.
    """
    gold_dir = gold_dir or store_folder(spark, "gold", data_dir)
    i = CrmInputs(spark, data_dir, as_of)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{gold_dir}/{name}")
        return spark.read.parquet(f"{gold_dir}/{name}")

    tables = {
        "dim_date": write("dim_date", M.dim_date(spark)),
        "dim_account": write("dim_account", i.dim_account),
        "dim_user": write("dim_user", i.dim_user),
        "dim_product": write("dim_product", M.dim_product(i.products)),
    }
    fact = write("fact_opportunities", i.fact)
    tables["fact_opportunities"] = fact
    tables["fact_line_items"] = write("fact_line_items", M.fact_line_items(i.line_items, fact))
    tables["fact_stage_history"] = write("fact_stage_history", M.fact_stage_history(i.stage_history, fact))
    failed = Q.run_checks(tables, Q.MART_SUITE).where(F.col("failures") > 0)
    if not failed.isEmpty():
        raise ValueError(f"star schema checks failed: {failed.collect()}")
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def mart_quality_checks(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """All declared checks of the star schema and the rollups, foreign keys included, with their failures.

    The tables are written first, since each is read by several checks: the cleaned
    ones that several marts start from, so that each is cleaned once, and of the
    facts the columns that are read again.
    """
    i = CrmInputs(spark, data_dir, as_of)
    folder = run_folder(spark, "marts")

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    i.opportunities = written("opportunities", i.opportunities)
    i.line_items = written("line_items", i.line_items)
    i.stage_history = written("stage_history", i.stage_history)
    i.activities = written("activities", i.activities.drop("activity_id", "user_id", "subject", "outcome"))
    fact = written("fact_opportunities", i.fact)
    return Q.check_published({
        "dim_product": M.dim_product(i.products), "dim_account": written("dim_account", i.dim_account),
        "dim_user": written("dim_user", i.dim_user), "dim_date": M.dim_date(spark).withColumnRenamed("date", "date_day"),
        "fact_opportunities": fact, "fact_opportunities_scored": M.fact_opportunities_scored(fact, i.latest),
        "fact_line_items": written("fact_line_items", M.fact_line_items(i.line_items, fact).select(*Q.checked_columns("fact_line_items"))),
        "fact_stage_history": written("fact_stage_history", M.fact_stage_history(i.stage_history, fact).select(*Q.checked_columns("fact_stage_history"))),
        "int_agent_performance": i.agent_performance, "int_client_deal_history": i.client_history,
        "int_deal_activity_summary": written("activity_summary", i.activity_summary),
        "int_deal_line_item_summary": written("line_item_summary", R.deal_line_item_summary(i.line_items)),
    })
