"""Gold star schema: dimensions, the deal fact, child facts and the scored fact.

Child tables are reduced to deal grain before they meet the deal table, so the
fact is built from one-row-per-deal inputs joined on ``opportunity_id``; the
aggregations already hash-partition on that key, so Spark joins them without
re-shuffling. Agent- and client-level inputs are small per key and AQE
broadcasts them when their measured size allows, or splits a skewed agent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions import columns as X
from dealflow.operators import rollups as R

DEFAULT_RATE = config.DEFAULTS["win_rate"]


def dim_date(spark, start: str = "2015-01-01", end: str = "2025-12-31") -> DataFrame:
    """One row per calendar day with keys, calendar parts and fiscal labels."""
    d = F.col("date")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")
    )
    return days.select(
        X.date_key(d).alias("date_sk"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (X.fiscal_quarter_end(d) == 1).alias("is_quarter_end_period"),
        (d == F.last_day(d)).alias("is_month_end"),
        F.year(d).alias("fiscal_year"),
        F.format_string("FY%d-Q%d", F.year(d), F.quarter(d)).alias("fiscal_period"),
    )


def dim_account(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Cleaned accounts with a surrogate key and closed-deal history, defaulted when absent."""
    a = accounts.drop("_loaded_at")
    h = history
    return a.join(h, "account_id", "left").select(
        X.surrogate_key("account_id").alias("account_sk"),
        *a.columns,
        F.coalesce(h["total_deals_ever"], F.lit(0).cast("long")).alias("total_deals_ever"),
        F.coalesce(h["total_won_deals"], F.lit(0).cast("long")).alias("total_won_deals"),
        F.coalesce(h["client_win_rate"], F.lit(0.0)).alias("client_win_rate"),
        F.coalesce(h["client_is_new"], F.lit(1)).alias("client_is_new"),
        F.coalesce(h["total_lifetime_value"], F.lit(0.0)).alias("total_lifetime_value"),
        h["avg_deal_value"],
        h["days_since_last_closed_deal"],
        F.coalesce(h["total_active_deals"], F.lit(0).cast("long")).alias("total_active_deals"),
        h["most_common_division"],
        h["client_preferred_region"],
    )


def dim_user(users: DataFrame, perf: DataFrame) -> DataFrame:
    """Cleaned users with a surrogate key, full name and defaulted performance figures."""
    u = users.drop("_loaded_at")
    p = perf
    zero_l = F.lit(0).cast("long")
    counts = ["total_closed_deals", "total_won_deals"]
    return u.join(p, u["user_id"] == p["agent_id"], "left").select(
        X.surrogate_key(u["user_id"]).alias("user_sk"),
        u["user_id"],
        F.concat(u["first_name"], F.lit(" "), u["last_name"]).alias("full_name"),
        *[u[c] for c in u.columns if c != "user_id"],
        *[F.coalesce(p[c], zero_l).alias(c) for c in counts],
        F.coalesce(p["overall_win_rate"], F.lit(0.0)).alias("overall_win_rate"),
        F.coalesce(p["trailing_12m_win_rate"], F.lit(0.0)).alias("trailing_12m_win_rate"),
        F.coalesce(p["trailing_12m_closed_deals"], zero_l).alias("trailing_12m_closed_deals"),
        F.coalesce(p["current_open_deals"], zero_l).alias("current_open_deals"),
        p["avg_deal_value_won"],
        p["avg_days_to_close_won"],
        *[F.coalesce(p[f"win_rate_{d.lower()}"], F.lit(0.0)).alias(f"win_rate_{d.lower()}")
          for d in config.DIVISIONS],
    )


def dim_product(products: DataFrame) -> DataFrame:
    p = products.drop("_loaded_at")
    return p.select(X.surrogate_key("product_id").alias("product_sk"), *p.columns)


def latest_contract(contracts: DataFrame) -> DataFrame:
    """One contract per deal: the latest signed (NULL dates last), then the greatest id."""
    order = F.struct(F.col("signed_date"), F.col("contract_id"))
    return contracts.groupBy("opportunity_id").agg(
        F.max_by("number_of_revisions", order).alias("contract_revision_count")
    )


def fact_opportunities(opps: DataFrame, users: DataFrame, acts: DataFrame, lines: DataFrame,
                       history: DataFrame, contracts: DataFrame,
                       as_of: _dt.date = config.AS_OF) -> DataFrame:
    """One row per cleaned deal with keys, timing flags and deal, agent and client context."""
    perf = R.agent_performance(opps, as_of)
    client = R.client_deal_history(opps, as_of)
    act = R.deal_activity_summary(acts, as_of)
    li = R.deal_line_item_summary(lines)
    st = R.deal_stage_durations(history)
    ct = latest_contract(contracts)
    u = users.select(
        F.col("user_id").alias("_uid"),
        F.col("division").alias("_agent_division"),
        F.col("seniority_level").alias("_seniority"),
    )
    o = opps
    joined = (
        o.join(act, "opportunity_id", "left")
        .join(li, "opportunity_id", "left")
        .join(st, "opportunity_id", "left")
        .join(ct, "opportunity_id", "left")
        .join(perf, o["owner_user_id"] == perf["agent_id"], "left")
        .join(u, o["owner_user_id"] == u["_uid"], "left")
        .join(client.select(
            F.col("account_id").alias("_acc"), "client_win_rate", "client_is_new",
            "total_lifetime_value", "days_since_last_closed_deal",
        ), o["account_id"] == F.col("_acc"), "left")
    )
    day0 = X.as_of_lit(as_of)
    div_rate = F.lit(DEFAULT_RATE)
    for d in reversed(config.DIVISIONS):
        div_rate = F.when(
            o["division"] == d, F.coalesce(F.col(f"win_rate_{d.lower()}"), F.lit(DEFAULT_RATE))
        ).otherwise(div_rate)
    z = F.lit(0)
    zl = F.lit(0).cast("long")
    return joined.select(
        X.surrogate_key(o["opportunity_id"]).alias("opportunity_sk"),
        X.surrogate_key(o["account_id"]).alias("account_sk"),
        X.surrogate_key(o["owner_user_id"]).alias("user_sk"),
        X.date_key(o["created_date"]).alias("created_date_sk"),
        X.date_key(o["expected_close_date"]).alias("expected_close_date_sk"),
        X.date_key(o["close_date_actual"]).alias("close_date_sk"),
        o["opportunity_id"], o["account_id"], o["owner_user_id"],
        o["opportunity_name"], o["division"], o["region"], o["deal_type"], o["lead_source"],
        o["stage"], o["lost_reason"], o["fiscal_year"], o["fiscal_quarter"],
        F.lit("USD").alias("currency_code"),
        o["amount"], o["discount_pct"], o["probability_manual"], o["is_won"], o["is_renewal"],
        o["is_open"], o["created_date"], o["close_date_actual"],
        o["total_days_in_funnel"], o["days_overdue"],
        F.datediff(o["expected_close_date"], day0).alias("days_until_expected_close"),
        F.when((o["days_overdue"] > 0) & (o["is_open"] == 1), 1).otherwise(0).alias("is_overdue"),
        X.fiscal_quarter_end(o["created_date"]).alias("is_fiscal_quarter_end_period"),
        F.coalesce(F.col("trailing_12m_win_rate"), F.lit(DEFAULT_RATE)).alias("agent_trailing_12m_win_rate"),
        F.coalesce(F.col("_seniority"), F.lit(config.DEFAULTS["seniority_level"])).alias("agent_seniority_level"),
        F.coalesce(F.col("current_open_deals"), zl).alias("agent_current_open_deals"),
        div_rate.alias("agent_win_rate_this_division"),
        F.when(F.col("_agent_division") == o["division"], 1).otherwise(0).alias("is_vertical_specialist"),
        F.coalesce(F.col("client_win_rate"), F.lit(DEFAULT_RATE)).alias("client_win_rate"),
        F.coalesce(F.col("client_is_new"), F.lit(1)).alias("client_is_new"),
        F.coalesce(F.col("total_lifetime_value"), F.lit(0.0)).alias("client_total_lifetime_value"),
        F.col("days_since_last_closed_deal").alias("client_days_since_last_deal"),
        F.coalesce(F.col("total_activities"), zl).alias("total_activities"),
        F.col("days_since_last_activity"),
        F.coalesce(F.col("engagement_score"), F.lit(DEFAULT_RATE)).alias("engagement_score"),
        F.coalesce(F.col("positive_activity_ratio"), F.lit(DEFAULT_RATE)).alias("positive_activity_ratio"),
        F.coalesce(F.col("line_item_count"), zl).alias("line_item_count"),
        F.coalesce(F.col("deal_complexity_score"), zl).alias("deal_complexity_score"),
        F.coalesce(F.col("has_usage_rights"), z).alias("has_usage_rights"),
        F.coalesce(F.col("has_minimum_guarantee"), z).alias("has_minimum_guarantee"),
        F.coalesce(F.col("days_in_lead"), zl).alias("days_in_lead_stage"),
        F.coalesce(F.col("days_in_qualified"), zl).alias("days_in_qualified_stage"),
        F.coalesce(F.col("days_in_opportunity"), zl).alias("days_in_opportunity_stage"),
        F.coalesce(F.col("days_in_negotiation"), zl).alias("days_in_negotiation_stage"),
        F.coalesce(F.col("stage_regression_count"), zl).alias("stage_regression_count"),
        F.coalesce(F.col("contract_revision_count"), z).alias("contract_revision_count"),
    )


_DEAL_CONTEXT = ["division", "region", "is_won", "is_open", "fiscal_year", "fiscal_quarter"]


def _with_deal_context(child: DataFrame, opps: DataFrame) -> DataFrame:
    deal = opps.select(
        F.col("opportunity_id").alias("_oid"),
        F.col("opportunity_id").alias("_deal_id"), "account_id", "owner_user_id",
        F.col("created_date").alias("_deal_created"),
        *[F.col(c).alias(f"_d_{c}") for c in _DEAL_CONTEXT],
    )
    return child.join(deal, child["opportunity_id"] == deal["_oid"], "left")


def fact_line_items(lines: DataFrame, opps: DataFrame) -> DataFrame:
    """Each cleaned line with keys, currency and deal context; lines of unknown deals kept."""
    j = _with_deal_context(lines.drop("_loaded_at"), opps)
    return j.select(
        X.surrogate_key(lines["line_item_id"]).alias("line_item_sk"),
        X.surrogate_key("_deal_id").alias("opportunity_sk"),
        X.surrogate_key("account_id").alias("account_sk"),
        X.surrogate_key("owner_user_id").alias("user_sk"),
        X.date_key(F.col("_deal_created")).alias("opportunity_date_sk"),
        X.surrogate_key(lines["product_id"]).alias("product_sk"),
        lines["line_item_id"], lines["opportunity_id"], lines["product_id"],
        lines["line_item_name"], lines["line_item_type"], lines["unit_type"],
        F.lit("USD").alias("currency_code"),
        lines["unit_price"], lines["quantity"], lines["gross_amount"],
        lines["discount_applied_pct"], lines["net_amount"], lines["is_negotiated"],
        lines["created_date"],
        *[F.col(f"_d_{c}").alias(c) for c in _DEAL_CONTEXT],
    )


def fact_stage_history(history: DataFrame, opps: DataFrame) -> DataFrame:
    """Each cleaned transition with keys, an entry-date key and deal context."""
    h = history.drop("_loaded_at")
    j = _with_deal_context(h, opps)
    return j.select(
        X.surrogate_key(h["stage_history_id"]).alias("stage_history_sk"),
        X.surrogate_key("_deal_id").alias("opportunity_sk"),
        X.surrogate_key("account_id").alias("account_sk"),
        X.surrogate_key("owner_user_id").alias("user_sk"),
        X.date_key(h["stage_entered_date"]).alias("stage_entered_date_sk"),
        h["stage_history_id"], h["opportunity_id"], h["from_stage"], h["to_stage"],
        h["stage_order"], h["stage_entered_date"], h["stage_exited_date"],
        h["changed_by_user_id"], h["days_in_stage"], h["is_regression"],
        *[F.col(f"_d_{c}").alias(c) for c in _DEAL_CONTEXT],
    )


PREDICTION_COLS = [
    "opportunity_id", "prediction_date", "model_version", "win_probability", "win_predicted",
    "probability_band", "top_positive_factors", "top_negative_factors",
]


def prediction_rank(prefix: str = "") -> list:
    """Values that rank predictions, most significant first (greater is newer):
    scored_at, numeric version, probability, then the remaining columns so the
    rank is total."""
    def c(n):
        return F.col(prefix + n)

    return [
        c("scored_at"), X.model_version_number(c("model_version")), c("win_probability"),
        c("prediction_date"), c("model_version"), c("win_predicted"), c("probability_band"),
        c("top_positive_factors"), c("top_negative_factors"),
    ]


def prediction_order(prefix: str = "") -> list:
    """Newest first, NULL last, by :func:`prediction_rank`."""
    return [v.desc_nulls_last() for v in prediction_rank(prefix)]


def latest_predictions(history: DataFrame) -> DataFrame:
    """Newest classifier prediction per normalized deal id; exact repeats count once."""
    h = history.withColumn("opportunity_id", X.norm_id("opportunity_id"))
    w = Window.partitionBy("opportunity_id").orderBy(*prediction_order())
    return (
        h.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
        .select(*PREDICTION_COLS, F.col("scored_at").alias("last_scored_at"))
    )


def fact_opportunities_scored(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Every fact column plus the deal's latest classifier prediction."""
    p = latest.withColumnRenamed("opportunity_id", "_pid")
    return fact.join(p, fact["opportunity_id"] == p["_pid"], "left").drop("_pid")


def scored_deals(opps: DataFrame, latest: DataFrame) -> DataFrame:
    """Cleaned deals with their latest prediction attached (NULL when never scored)."""
    p = latest.select(
        F.col("opportunity_id").alias("_pid"), "win_probability", "win_predicted",
        "probability_band", "top_positive_factors", "top_negative_factors", "last_scored_at",
    )
    return opps.join(p, opps["opportunity_id"] == p["_pid"], "left").drop("_pid")
