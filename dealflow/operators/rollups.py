"""Silver rollups: agent, client, deal-activity, deal-line and deal-stage aggregates.

Each rollup is one conditional ``groupBy`` over its input, so Spark does a
single partial (map-side) aggregation and one shuffle of partial results,
however many measures are computed. Hot keys (a busy agent, a large client)
are harmless because only per-task partials cross the network.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions import columns as X

def closed():
    return F.col("is_won").isNotNull()


def won():
    return F.col("is_won") == 1


def is_open():
    return F.col("is_open") == 1


def _rate(num, den):
    return X.safe_divide(num, den)


def agent_performance(opps: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Per owner with a closed deal: counts, overall, trailing and per-division win rates."""
    since = F.add_months(X.as_of_lit(as_of), -config.TRAILING_MONTHS)
    trailing = closed() & (F.col("close_date_actual") >= since)
    div_aggs = []
    for d in config.DIVISIONS:
        in_div = F.col("division") == d
        div_aggs += [
            F.count_if(closed() & in_div & won()).alias(f"_won_{d}"),
            F.count_if(closed() & in_div).alias(f"_closed_{d}"),
        ]
    agg = opps.groupBy(F.col("owner_user_id").alias("agent_id")).agg(
        F.count_if(closed()).alias("total_closed_deals"),
        F.count_if(won()).alias("total_won_deals"),
        F.count_if(trailing).alias("trailing_12m_closed_deals"),
        F.count_if(trailing & won()).alias("trailing_12m_won_deals"),
        F.avg(F.when(won(), F.col("amount"))).alias("avg_deal_value_won"),
        F.avg(F.when(won(), F.col("total_days_in_funnel"))).alias("avg_days_to_close_won"),
        F.count_if(is_open()).alias("current_open_deals"),
        *div_aggs,
    ).where(F.col("total_closed_deals") > 0)
    return agg.select(
        "agent_id", "total_closed_deals", "total_won_deals",
        _rate("total_won_deals", "total_closed_deals").alias("overall_win_rate"),
        "trailing_12m_closed_deals", "trailing_12m_won_deals",
        _rate("trailing_12m_won_deals", "trailing_12m_closed_deals").alias("trailing_12m_win_rate"),
        "avg_deal_value_won", "avg_days_to_close_won", "current_open_deals",
        *[_rate(f"_won_{d}", f"_closed_{d}").alias(f"win_rate_{d.lower()}") for d in config.DIVISIONS],
    )


def agent_division_rates(opps: DataFrame, users: DataFrame) -> DataFrame:
    """One row per owner and division with a closed deal. A NULL owner or division is a value of its own.

    ``is_vertical_specialist`` is 1 where the division is the agent's own.
    """
    agg = opps.where(closed()).groupBy(F.col("owner_user_id").alias("agent_id"), "division").agg(
        F.count(F.lit(1)).alias("closed_deals"), F.count_if(won()).alias("won_deals"))
    own = users.select(F.col("user_id").alias("_uid"), F.col("division").alias("_own"))
    return agg.join(own, F.col("agent_id") == F.col("_uid"), "left").select(
        "agent_id", "division", "closed_deals", "won_deals", _rate("won_deals", "closed_deals").alias("win_rate"),
        F.coalesce((F.col("_own") == F.col("division")).cast("int"), F.lit(0)).alias("is_vertical_specialist"))


def group_mode(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Most frequent ``value`` per ``key``, NULL counted as a value; ties to the
    smallest value with NULL last. Two partial aggregations, no window."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct((-F.col("_n")).alias("n"), F.col(value).isNull().alias("is_null"), F.col(value).alias("v"))
    return counts.groupBy(key).agg(F.min_by(F.col(value), order).alias(alias))


def client_deal_history(opps: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Per account with a closed deal: counts, win rate, newness, value, recency, modes."""
    agg = opps.groupBy("account_id").agg(
        F.count_if(closed()).alias("total_deals_ever"),
        F.count_if(won()).alias("total_won_deals"),
        F.sum(F.when(won(), F.coalesce(F.col("amount"), F.lit(0.0))).otherwise(F.lit(0.0)))
        .alias("total_lifetime_value"),
        F.avg(F.when(closed(), F.col("amount"))).alias("avg_deal_value"),
        F.max(F.when(closed(), F.col("close_date_actual"))).alias("_last_close"),
        F.count_if(is_open()).alias("total_active_deals"),
    ).where(F.col("total_deals_ever") > 0)
    base = agg.select(
        "account_id", "total_deals_ever", "total_won_deals",
        _rate("total_won_deals", "total_deals_ever").alias("client_win_rate"),
        F.when(F.col("total_won_deals") == 0, 1).otherwise(0).alias("client_is_new"),
        "total_lifetime_value", "avg_deal_value",
        F.datediff(X.as_of_lit(as_of), "_last_close").alias("days_since_last_closed_deal"),
        "total_active_deals",
    )
    div_mode = group_mode(opps, "account_id", "division", "most_common_division")
    reg_mode = group_mode(opps, "account_id", "region", "client_preferred_region")
    return base.join(div_mode, "account_id", "left").join(reg_mode, "account_id", "left")


def deal_activity_summary(acts: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Per deal with activities: counts, outcome mix, recency, silence and engagement."""
    day0 = X.as_of_lit(as_of)
    recent = F.col("activity_date") >= F.date_sub(day0, config.RECENT_ACTIVITY_DAYS)
    agg = acts.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("total_activities"),
        F.sum("is_positive_outcome").cast("long").alias("total_positive_activities"),
        F.sum("is_negative_outcome").cast("long").alias("total_negative_activities"),
        F.max("activity_date").alias("_last"),
        F.count_if(recent).alias("activities_last_14_days"),
        F.count_if(F.col("activity_type") == "In-Person Meeting").alias("total_meetings"),
        F.count_if(F.col("activity_type") == "Phone Call").alias("total_calls"),
        F.count_if(F.col("activity_type") == "Email").alias("total_emails"),
    )
    return agg.select(
        "opportunity_id", "total_activities", "total_positive_activities", "total_negative_activities",
        _rate("total_positive_activities", "total_activities").alias("positive_activity_ratio"),
        F.coalesce("_last", F.lit(config.DEFAULTS["last_activity_date"])).alias("last_activity_date"),
        F.coalesce(F.datediff(day0, "_last"), F.lit(config.DEFAULTS["days_since_activity"]))
        .alias("days_since_last_activity"),
        "activities_last_14_days",
        _rate("activities_last_14_days", "total_activities").alias("engagement_score"),
        "total_meetings", "total_calls", "total_emails",
    )


def usage_rights_line(t: Column) -> Column:
    """A line type that grants usage rights (any case)."""
    return t.ilike("%usage rights%")


def minimum_guarantee_line(t: Column) -> Column:
    """A line type that carries a minimum guarantee: the phrase or ``mg`` anywhere, any case."""
    return t.ilike("%minimum guarantee%") | t.ilike("%mg%")


def deal_line_item_summary(lines: DataFrame) -> DataFrame:
    """Per deal with lines: counts, complexity, sums, discount stats and clause flags."""
    t = F.col("line_item_type")
    agg = lines.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("line_item_count"),
        F.countDistinct(t).alias("distinct_line_item_types"),
        F.sum("gross_amount").alias("total_gross_amount"),
        F.sum("net_amount").alias("total_net_amount"),
        F.max("discount_applied_pct").alias("max_line_item_discount"),
        F.avg("discount_applied_pct").alias("avg_line_item_discount"),
        F.max(F.when(usage_rights_line(t), 1).otherwise(0)).alias("has_usage_rights"),
        F.max(F.when(minimum_guarantee_line(t), 1).otherwise(0)).alias("has_minimum_guarantee"),
        F.sum("is_negotiated").cast("long").alias("negotiated_item_count"),
    )
    return agg.select(
        "opportunity_id", "line_item_count", "distinct_line_item_types",
        (F.col("line_item_count") * F.col("distinct_line_item_types")).alias("deal_complexity_score"),
        "total_gross_amount", "total_net_amount", "max_line_item_discount", "avg_line_item_discount",
        "has_usage_rights", "has_minimum_guarantee", "negotiated_item_count",
    )


STAGE_DAY_COLUMNS = {
    "Lead": "days_in_lead",
    "Qualified Lead": "days_in_qualified",
    "Opportunity": "days_in_opportunity",
    "Negotiation": "days_in_negotiation",
}


def deal_stage_durations(history: DataFrame) -> DataFrame:
    """Per deal with transitions: summed days per open stage and the regression count."""
    days = F.coalesce(F.col("days_in_stage").cast("long"), F.lit(0))
    return history.groupBy("opportunity_id").agg(
        *[F.sum(F.when(F.col("to_stage") == s, days).otherwise(F.lit(0))).cast("long").alias(name)
          for s, name in STAGE_DAY_COLUMNS.items()],
        F.sum("is_regression").cast("long").alias("stage_regression_count"),
    )


def division_median_days(opps: DataFrame) -> DataFrame:
    """Exact, interpolated median of funnel days per division over closed deals with days > 0."""
    return (
        opps.where(closed() & (F.col("total_days_in_funnel") > 0))
        .groupBy("division")
        .agg(F.median(F.col("total_days_in_funnel").cast("double")).alias("median_days_to_close"))
    )


def account_last_activity(accounts: DataFrame, opps: DataFrame, acts: DataFrame) -> DataFrame:
    """Each account's latest activity date through its deals, else its own recorded date."""
    per_deal = acts.groupBy("opportunity_id").agg(F.max("activity_date").alias("_d"))
    per_account = (
        opps.select("opportunity_id", "account_id")
        .join(per_deal, "opportunity_id")
        .groupBy("account_id").agg(F.max("_d").alias("_latest"))
    )
    return accounts.join(per_account, "account_id", "left").select(
        "account_id", F.coalesce("_latest", "last_activity_date").alias("last_activity_date")
    )


def open_deal_counts(opps: DataFrame) -> DataFrame:
    """Open deals and open amount per owner and per account, owners with only open deals included."""
    kinds = F.explode(F.array(
        F.struct(F.lit("owner").alias("grouping"), F.col("owner_user_id").alias("id")),
        F.struct(F.lit("account").alias("grouping"), F.col("account_id").alias("id")),
    ))
    return (
        opps.where(is_open())
        .select(kinds.alias("k"), "amount")
        .select("k.grouping", "k.id", "amount")
        .where(F.col("id").isNotNull())
        .groupBy("grouping", "id")
        .agg(F.count(F.lit(1)).alias("open_deals"), F.sum("amount").alias("open_amount"))
    )
