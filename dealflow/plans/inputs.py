"""Lazily built inputs of every job: raw tables, the silver layer and shared rollups.

One ``CrmInputs`` per data folder and reporting date. Each property is a lazy
DataFrame built once per object, so a job that needs the cleaned deals in
several places plans them once and Spark reuses the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dealflow import config
from dealflow.operators import clean as C
from dealflow.operators import features as FE
from dealflow.operators import marts as M
from dealflow.operators import reports as RP
from dealflow.operators import rollups as R
from dealflow.operators.versions import deal_versions
from dealflow.sources.crm import read_raw


class CrmInputs:
    def __init__(self, spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def silver(self, name: str) -> DataFrame:
        """A cleaned table by its silver name (``stg_crm_...``)."""
        raw_name, fn, _, takes_as_of = C.SILVER_TABLES[name]
        return fn(self.raw(raw_name), self.as_of) if takes_as_of else fn(self.raw(raw_name))

    @cached_property
    def opportunities(self) -> DataFrame:
        return self.silver("stg_crm_opportunities")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.silver("stg_crm_accounts")

    @cached_property
    def contacts(self) -> DataFrame:
        return self.silver("stg_crm_contacts")

    @cached_property
    def users(self) -> DataFrame:
        return self.silver("stg_crm_users")

    @cached_property
    def products(self) -> DataFrame:
        return self.silver("stg_crm_products")

    @cached_property
    def line_items(self) -> DataFrame:
        return self.silver("stg_crm_line_items")

    @cached_property
    def stage_history(self) -> DataFrame:
        return self.silver("stg_crm_stage_history")

    @cached_property
    def activities(self) -> DataFrame:
        return self.silver("stg_crm_activities")

    @cached_property
    def contracts(self) -> DataFrame:
        return self.silver("stg_crm_contracts")

    @cached_property
    def versions(self) -> DataFrame:
        """When the warehouse held which version of each deal as current."""
        return deal_versions(self.raw("crm_opportunity_changes"))

    @cached_property
    def ml_history(self) -> DataFrame:
        return self.raw("ml_predictions")

    @cached_property
    def llm_history(self) -> DataFrame:
        return self.raw("llm_predictions")

    @cached_property
    def latest(self) -> DataFrame:
        return M.latest_predictions(self.ml_history)

    @cached_property
    def llm_latest(self) -> DataFrame:
        return RP.latest_retrieval(self.llm_history)

    @cached_property
    def scored(self) -> DataFrame:
        return M.scored_deals(self.opportunities, self.latest)

    @cached_property
    def agent_performance(self) -> DataFrame:
        return R.agent_performance(self.opportunities, self.as_of)

    @cached_property
    def client_history(self) -> DataFrame:
        return R.client_deal_history(self.opportunities, self.as_of)

    @cached_property
    def activity_summary(self) -> DataFrame:
        return R.deal_activity_summary(self.activities, self.as_of)

    @cached_property
    def dim_account(self) -> DataFrame:
        return M.dim_account(self.accounts, self.client_history)

    @cached_property
    def dim_user(self) -> DataFrame:
        return M.dim_user(self.users, self.agent_performance)

    @cached_property
    def fact(self) -> DataFrame:
        return M.fact_opportunities(
            self.opportunities, self.users, self.activities, self.line_items,
            self.stage_history, self.contracts, self.as_of,
        )

    @cached_property
    def features(self) -> DataFrame:
        return FE.deal_features(self.fact, self.dim_account)

    @cached_property
    def split(self) -> DataFrame:
        return FE.chronological_split(self.opportunities)

    @cached_property
    def backtest(self) -> DataFrame:
        """Latest stored score per deal whose outcome is now known: (opportunity_id, p, y)."""
        o = self.opportunities.where("is_won IS NOT NULL").select("opportunity_id", "is_won")
        p = self.latest.select("opportunity_id", "win_probability")
        return p.join(o, "opportunity_id").select(
            "opportunity_id", p["win_probability"].alias("p"), o["is_won"].alias("y")
        )
