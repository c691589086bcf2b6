"""Report tables: pipeline, win rates, funnel, agents, clients, forecast, scorer comparison."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow import config
from dealflow.operators import reports as RP
from dealflow.operators import rollups as R
from dealflow.operators import slicing, versions
from dealflow.plans.inputs import CrmInputs


def open_deal_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open pipeline value and open deal count per division."""
    return RP.open_deal_value(CrmInputs(spark, data_dir).opportunities)


def weighted_open_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability-weighted open pipeline per division from the latest scores."""
    return RP.weighted_open_value(CrmInputs(spark, data_dir).scored)


def open_deal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-confidence open deals and low-probability open pipeline per division."""
    return RP.open_deal_risk(CrmInputs(spark, data_dir).scored)


def deal_quadrants(spark: SparkSession, data_dir: str, p_cut: float = config.QUADRANT_P_CUT) -> DataFrame:
    """Each open scored deal placed in an action quadrant."""
    return RP.deal_quadrants(CrmInputs(spark, data_dir).scored, p_cut)


def win_rate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won over closed deals by division, agent, client and client country."""
    i = CrmInputs(spark, data_dir)
    return RP.win_rate_by_dimension(i.opportunities, i.accounts)


def win_rate_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate per division and year against the year before."""
    return RP.win_rate_yoy(CrmInputs(spark, data_dir).opportunities)


def win_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly win rate per division by creation month."""
    return RP.win_rate_trend(CrmInputs(spark, data_dir).opportunities)


def avg_days_to_close(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Mean funnel days of won deals per division and per agent."""
    return RP.avg_days_to_close(CrmInputs(spark, data_dir, as_of).opportunities)


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals reaching each funnel stage with value and conversion."""
    i = CrmInputs(spark, data_dir)
    return RP.stage_funnel(i.stage_history, i.opportunities)


def default_selection(opps: DataFrame) -> DataFrame:
    """The open deal with the smallest id, used when no selection is given."""
    return opps.where(F.col("is_open") == 1).agg(F.min("opportunity_id").alias("opportunity_id"))


def deal_briefing(spark: SparkSession, data_dir: str, selection=None,
                  as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Briefing for one selected deal: score, amount, stage, factors, agent, client."""
    i = CrmInputs(spark, data_dir, as_of)
    sel = selection if selection is not None else default_selection(i.opportunities)
    return RP.deal_briefing(i.opportunities, i.latest, i.dim_user, i.accounts, sel)


def agent_leaderboard(spark: SparkSession, data_dir: str, min_won: int = config.LEADERBOARD_MIN_WON,
                      as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Agents with enough won deals ranked by win rate."""
    return RP.agent_leaderboard(CrmInputs(spark, data_dir, as_of).dim_user, min_won)


def agent_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open deals per agent against the overload line, with win-rate quadrant."""
    return RP.agent_workload(CrmInputs(spark, data_dir).opportunities)


def top_clients(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The clients with the largest lifetime value of won deals."""
    i = CrmInputs(spark, data_dir)
    return RP.top_clients(i.opportunities, i.accounts, n)


def top_client_trend(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Yearly win rate of the most valuable clients."""
    i = CrmInputs(spark, data_dir)
    return RP.top_client_trend(i.opportunities, i.accounts, n)


def at_risk_clients(spark: SparkSession, data_dir: str, days: int = config.AT_RISK_SILENT_DAYS,
                    as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Distinct clients with an open deal silent for at least the given days."""
    i = CrmInputs(spark, data_dir, as_of)
    return RP.at_risk_clients(i.opportunities, i.activity_summary, days)


def client_risk_table(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Per client, silent open deals, longest silence and a risk flag."""
    i = CrmInputs(spark, data_dir, as_of)
    return RP.client_risk_table(i.opportunities, i.activity_summary, i.accounts)


def open_value_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open pipeline per probability band as a waterfall."""
    return RP.open_value_by_band(CrmInputs(spark, data_dir).scored)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed revenue, open and weighted pipeline and coverage per division and overall."""
    return RP.revenue_forecast(CrmInputs(spark, data_dir).scored)


def retrieval_briefing(spark: SparkSession, data_dir: str, selection=None) -> DataFrame:
    """The retrieval scorer's latest view of one selected deal."""
    i = CrmInputs(spark, data_dir)
    sel = selection if selection is not None else default_selection(i.opportunities)
    return RP.retrieval_briefing(i.opportunities, i.llm_latest, sel)


def retrieval_weighted_open_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open pipeline weighted by the retrieval scorer's latest probability."""
    i = CrmInputs(spark, data_dir)
    return RP.retrieval_weighted_open_value(i.opportunities, i.llm_latest)


def comparison(spark: SparkSession, data_dir: str, run_date: _dt.date = config.AS_OF) -> DataFrame:
    i = CrmInputs(spark, data_dir)
    return RP.compare_models(i.latest, i.llm_latest, run_date)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band agreement, high-disagreement count and delta statistics of the two scorers."""
    return RP.model_agreement(comparison(spark, data_dir))


def disagreement_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals where the two scorers differ by more than 0.25, largest first."""
    return RP.disagreement_review(comparison(spark, data_dir))


def model_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of retrieval against classifier probability."""
    return RP.model_trend_line(comparison(spark, data_dir))


def probability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deal's classifier probability run by run, with its stage at each run."""
    i = CrmInputs(spark, data_dir)
    return RP.probability_history(i.ml_history, i.stage_history)


def star_slice(spark: SparkSession, data_dir: str,
               slices: Sequence[str] = ("account_tier", "agent_division", "created_quarter"),
               filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Deal measures by any deal, client, agent or date columns, under any filters."""
    i, filters = CrmInputs(spark, data_dir), filters or {}
    deals = slicing.sliceable_deals(i.scored, i.accounts, i.users, {*slices, *filters})
    return slicing.slice_deals(deals, slices, filters)


def status_bands(spark: SparkSession, data_dir: str, bands: DataFrame | None = None,
                 as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Red, amber or green for each open deal's probability, each division's coverage,
    each agent's open deals and each client's silence."""
    i = CrmInputs(spark, data_dir, as_of)
    open_deals = i.opportunities.where("is_open = 1").select("opportunity_id")
    measured = [
        ("win_probability", i.latest.join(open_deals, "opportunity_id"), "opportunity_id"),
        ("pipeline_coverage", RP.revenue_forecast(i.scored).where("NOT is_total"), "division"),
        ("open_deals", RP.agent_workload(i.opportunities), "agent_id"),
        ("max_days_silent", RP.client_risk_table(i.opportunities, i.activity_summary, i.accounts), "account_id"),
    ]
    values = None
    for name, df, subject in measured:
        rows = df.where(F.col(subject).isNotNull()).select(
            F.lit(name).alias("measure"), F.col(subject).alias("subject"), F.col(name).cast("double").alias("value"))
        values = rows if values is None else values.unionAll(rows)
    return slicing.with_status(values, bands if bands is not None else spark.createDataFrame(slicing.BANDS, slicing.BAND_SCHEMA))


def month_end_open_value(spark: SparkSession, data_dir: str, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Open value per division at each month end as it was known then, and what moved it."""
    i = CrmInputs(spark, data_dir, as_of)
    return versions.month_end_open_value(i.versions, i.opportunities, as_of)


def agent_division_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed and won deals and win rate of each agent per division, with the specialist flag."""
    i = CrmInputs(spark, data_dir)
    return R.agent_division_rates(i.opportunities, i.users)
