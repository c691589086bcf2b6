"""Report measures over cleaned deals and their latest scores.

Each function returns the table behind one report visual. All are
``groupBy``/``agg`` plans with map-side partial aggregation; the few windows
run over a fixed number of rows (five funnel stages, three bands) or within
one deal's own history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions import columns as X
from dealflow.functions.frames import attach_row, with_rank

def is_closed():
    return F.col("is_won").isNotNull()


def is_won_deal():
    return F.col("is_won") == 1


def is_open():
    return F.col("is_open") == 1


def has_score():
    return F.col("win_probability").isNotNull()


def open_deal_value(opps: DataFrame) -> DataFrame:
    return opps.where(is_open()).groupBy("division").agg(
        F.sum("amount").alias("total_pipeline_value"),
        F.count(F.lit(1)).alias("open_deal_count"),
    )


def weighted_open_value(scored: DataFrame) -> DataFrame:
    return scored.where(is_open() & has_score()).groupBy("division").agg(
        F.sum(F.col("amount") * F.col("win_probability")).alias("weighted_pipeline"),
        F.avg("win_probability").alias("avg_win_probability"),
        F.count(F.lit(1)).alias("scored_open_deals"),
    )


def open_deal_risk(scored: DataFrame) -> DataFrame:
    band = F.col("probability_band")
    return scored.where(is_open() & has_score()).groupBy("division").agg(
        F.count_if(band == "HIGH").alias("high_confidence_wins"),
        F.sum(F.when(band == "LOW", F.col("amount"))).alias("at_risk_pipeline"),
    )


def deal_quadrants(scored: DataFrame, p_cut: float = config.QUADRANT_P_CUT) -> DataFrame:
    deals = scored.where(is_open() & has_score() & F.col("amount").isNotNull())
    median = deals.agg(F.median("amount").alias("median_amount"))
    d = attach_row(deals, median)
    large = F.col("amount") >= F.col("median_amount")
    likely = F.col("win_probability") >= p_cut
    quadrant = (
        F.when(large & likely, "Close Now").when(likely, "Quick Wins")
        .when(large, "Rescue These").otherwise("Consider Dropping")
    )
    return d.select("opportunity_id", "amount", "win_probability", "median_amount", quadrant.alias("quadrant"))


def _dimension_rows(df: DataFrame, name_col: str, value_col: str, dims: dict[str, str]) -> DataFrame:
    """One row per input row and dimension: (name, value as text)."""
    arr = F.array(*[
        F.struct(F.lit(n).alias(name_col), F.col(c).cast("string").alias(value_col)) for n, c in dims.items()
    ])
    others = [c for c in df.columns]
    return df.select(*others, F.explode(arr).alias("_d")).select(
        *others, F.col(f"_d.{name_col}").alias(name_col), F.col(f"_d.{value_col}").alias(value_col)
    )


def _rate_aggs():
    return [
        F.count(F.lit(1)).alias("closed"),
        F.count_if(is_won_deal()).alias("won"),
    ]


def win_rate_by_dimension(opps: DataFrame, accounts: DataFrame) -> DataFrame:
    a = accounts.select(F.col("account_id").alias("_acc"), "country")
    closed = opps.where(is_closed()).select("division", "owner_user_id", "account_id", "is_won")
    j = closed.join(a, closed["account_id"] == a["_acc"], "left").drop("_acc")
    rows = _dimension_rows(j, "dimension", "value", {
        "division": "division", "agent": "owner_user_id", "client": "account_id", "country": "country",
    })
    return rows.groupBy("dimension", "value").agg(*_rate_aggs()).select(
        "dimension", "value", "closed", "won", X.safe_divide("won", "closed").alias("win_rate")
    )


def _closed_by_created(opps: DataFrame) -> DataFrame:
    return opps.where(is_closed() & F.col("created_date").isNotNull())


def win_rate_yoy(opps: DataFrame) -> DataFrame:
    per = _closed_by_created(opps).groupBy("division", F.year("created_date").alias("year")).agg(
        *_rate_aggs()
    ).select("division", "year", X.safe_divide("won", "closed").alias("win_rate"))
    prev = per.select(F.col("division").alias("_pdiv"), (F.col("year") + 1).alias("_pyear"),
                      F.col("win_rate").alias("win_rate_py"))
    j = per.join(prev, per["division"].eqNullSafe(prev["_pdiv"]) & (per["year"] == prev["_pyear"]), "left")
    return j.select(
        "division", "year", "win_rate", "win_rate_py",
        (F.col("win_rate") - F.col("win_rate_py")).alias("win_rate_yoy_change"),
    )


def win_rate_trend(opps: DataFrame) -> DataFrame:
    return _closed_by_created(opps).groupBy(
        "division", F.trunc("created_date", "month").alias("month")
    ).agg(*_rate_aggs()).select(
        "division", "month", "closed", "won", X.safe_divide("won", "closed").alias("win_rate")
    )


def avg_days_to_close(opps: DataFrame) -> DataFrame:
    won = opps.where(is_won_deal()).select("division", "owner_user_id", "total_days_in_funnel")
    rows = _dimension_rows(won, "grouping", "value", {"division": "division", "agent": "owner_user_id"})
    return rows.groupBy("grouping", "value").agg(
        F.count(F.lit(1)).alias("won_deals"),
        F.avg("total_days_in_funnel").alias("avg_days_to_close"),
    )


def stage_funnel(history: DataFrame, opps: DataFrame) -> DataFrame:
    spark = history.sparkSession
    stages = spark.createDataFrame(
        [(s, config.STAGE_ORDER[s]) for s in config.OPEN_STAGES] + [("Closed Won", 5)],
        "stage string, stage_order int",
    )
    per_deal = (
        history.where(F.col("to_stage").isin(config.OPEN_STAGES))
        .groupBy(F.col("to_stage").alias("stage"), "opportunity_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    amounts = opps.select(F.col("opportunity_id").alias("_oid"), "amount")
    open_rows = (
        per_deal.join(amounts, per_deal["opportunity_id"] == amounts["_oid"], "left")
        .groupBy("stage").agg(
            F.sum("_n").cast("long").alias("transitions"),
            F.count("opportunity_id").alias("deals"),  # a transition without a deal is no deal
            F.sum("amount").alias("value"),
        )
    )
    won_row = opps.where(is_won_deal()).agg(
        F.count(F.lit(1)).alias("transitions"), F.count(F.lit(1)).alias("deals"), F.sum("amount").alias("value"),
    ).select(F.lit("Closed Won").alias("stage"), "transitions", "deals", "value")
    rows = open_rows.unionByName(won_row)
    full = F.broadcast(stages).join(rows, "stage", "left").select(
        "stage", "stage_order",
        F.coalesce("transitions", F.lit(0).cast("long")).alias("transitions"),
        F.coalesce("deals", F.lit(0).cast("long")).alias("deals"),
        "value",
    )
    by_order = Window.orderBy("stage_order")
    return full.select(
        "stage", "stage_order", "transitions", "deals", "value",
        X.safe_divide("deals", F.lag("deals").over(by_order)).alias("conversion"),
    )


def _selection(spark, ids) -> DataFrame:
    """Selected deal ids, normalized, from a list or a one-column frame."""
    if isinstance(ids, DataFrame):
        frame = ids.select(ids.columns[0]).toDF("sel")
    else:
        frame = spark.createDataFrame([(i,) for i in ids], "sel string")
    return frame.select(X.norm_id("sel").alias("_sel")).where(F.col("_sel").isNotNull()).distinct()


def deal_briefing(opps: DataFrame, latest: DataFrame, users_dim: DataFrame, accounts: DataFrame,
                  selection) -> DataFrame:
    """Briefing columns for the selection; blank unless exactly one existing deal is selected."""
    spark = opps.sparkSession
    sel = _selection(spark, selection)
    chosen = opps.join(F.broadcast(sel), opps["opportunity_id"] == sel["_sel"], "left_semi")
    p = latest.select(F.col("opportunity_id").alias("_pid"), "win_probability",
                      "top_positive_factors", "top_negative_factors")
    u = users_dim.select(F.col("user_id").alias("_uid"), F.col("full_name").alias("agent_name"))
    a = accounts.select(F.col("account_id").alias("_acc"), "account_name")
    detail = (
        chosen.join(p, chosen["opportunity_id"] == p["_pid"], "left")
        .join(u, chosen["owner_user_id"] == u["_uid"], "left")
        .join(a, chosen["account_id"] == a["_acc"], "left")
    )
    cols = ["opportunity_id", "win_probability", "amount", "stage", "total_days_in_funnel",
            "top_positive_factors", "top_negative_factors", "agent_name", "account_name"]
    agg = detail.agg(
        F.count_distinct("opportunity_id").alias("selected_deals"),
        F.max_by(F.struct(*cols), F.col("opportunity_id")).alias("_one"),
    )
    return agg.select(
        "selected_deals",
        *[F.when(F.col("selected_deals") == 1, F.col(f"_one.{c}")).alias(c) for c in cols],
    )


def agent_leaderboard(users_dim: DataFrame, min_won: int = config.LEADERBOARD_MIN_WON) -> DataFrame:
    eligible = users_dim.where(F.col("total_won_deals") >= min_won)
    return with_rank(eligible, "leaderboard_rank", "overall_win_rate", "user_id").select(
        "user_id", "leaderboard_rank", "full_name", "division",
        "seniority_level", "overall_win_rate", "trailing_12m_win_rate", "current_open_deals",
        "avg_days_to_close_won", "total_won_deals",
    )


def agent_workload(opps: DataFrame, overload: int = config.OVERLOAD_OPEN_DEALS,
                   rate_cut: float = config.WORKLOAD_RATE_CUT) -> DataFrame:
    agg = opps.groupBy(F.col("owner_user_id").alias("agent_id")).agg(
        F.count_if(is_open()).alias("open_deals"),
        F.count_if(is_won_deal()).alias("_won"),
        F.count_if(is_closed()).alias("_closed"),
    )
    rate = X.safe_divide("_won", "_closed")
    return agg.select(
        "agent_id", "open_deals", rate.alias("win_rate"),
        (F.col("open_deals") > overload).alias("overloaded"),
        (rate >= rate_cut).alias("high_win_rate"),
    )


def top_clients(opps: DataFrame, accounts: DataFrame, n: int = 20) -> DataFrame:
    opps = opps.where(F.col("account_id").isNotNull())  # deals without an account are no client's
    value = opps.where(is_won_deal() & F.col("amount").isNotNull()).groupBy("account_id").agg(
        F.sum("amount").alias("lifetime_value"), F.count(F.lit(1)).alias("_wn"),
    )
    won_deals = opps.where(is_won_deal()).groupBy(F.col("account_id").alias("_a2")).agg(
        F.count(F.lit(1)).alias("won_deals"))
    # A top-n sort keeps n rows per task before the final merge; the rank
    # window then runs over those n rows only.
    order = [F.col("lifetime_value").desc(), F.col("account_id").asc()]
    top = value.orderBy(*order).limit(n)
    ranked = top.select("account_id", "lifetime_value", F.row_number().over(Window.orderBy(*order)).alias("client_rank"))
    a = accounts.select(F.col("account_id").alias("_acc"), "account_name", "account_tier")
    return (
        ranked.join(a, ranked["account_id"].eqNullSafe(a["_acc"]), "left")
        .join(won_deals, ranked["account_id"].eqNullSafe(won_deals["_a2"]), "left")
        .select("client_rank", "account_id", "account_name", "account_tier", "lifetime_value", "won_deals")
    )


def top_client_trend(opps: DataFrame, accounts: DataFrame, n: int = 5) -> DataFrame:
    top = top_clients(opps, accounts, n).select(F.col("account_id").alias("_top"))
    closed = _closed_by_created(opps)
    mine = closed.join(F.broadcast(top), closed["account_id"].eqNullSafe(top["_top"]), "left_semi")
    return mine.groupBy("account_id", F.year("created_date").alias("year")).agg(*_rate_aggs()).select(
        "account_id", "year", "closed", "won", X.safe_divide("won", "closed").alias("win_rate")
    )


def _silent_open(opps: DataFrame, activity: DataFrame) -> DataFrame:
    a = activity.select(F.col("opportunity_id").alias("_aid"), "days_since_last_activity")
    return opps.where(is_open()).join(a, opps["opportunity_id"] == a["_aid"], "inner")


def at_risk_clients(opps: DataFrame, activity: DataFrame, days: int = config.AT_RISK_SILENT_DAYS) -> DataFrame:
    silent = _silent_open(opps, activity).where(F.col("days_since_last_activity") >= days)
    return silent.agg(
        F.count_distinct("account_id").alias("at_risk_clients"),
        F.count(F.lit(1)).alias("silent_open_deals"),
    )


def client_risk_table(opps: DataFrame, activity: DataFrame, accounts: DataFrame,
                      silent_days: int = config.RISK_TABLE_SILENT_DAYS,
                      at_risk_days: int = config.AT_RISK_SILENT_DAYS) -> DataFrame:
    silent = _silent_open(opps, activity).where(F.col("days_since_last_activity") > silent_days)
    per = silent.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("silent_open_deals"),
        F.max("days_since_last_activity").alias("max_days_silent"),
        F.sum("amount").alias("silent_pipeline"),
    )
    a = accounts.select(F.col("account_id").alias("_acc"), "account_name")
    return per.join(a, per["account_id"].eqNullSafe(a["_acc"]), "left").select(
        "account_id", "account_name", "silent_open_deals", "max_days_silent",
        (F.col("max_days_silent") > at_risk_days).alias("at_risk"), "silent_pipeline",
    )


BANDS = [("HIGH", 1), ("MEDIUM", 2), ("LOW", 3)]


def open_value_by_band(scored: DataFrame) -> DataFrame:
    spark = scored.sparkSession
    bands = spark.createDataFrame([(b, o) for b, o in BANDS], "probability_band string, band_order int")
    per = scored.where(is_open() & has_score()).groupBy("probability_band").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("amount").alias("_sum"),
    )
    full = F.broadcast(bands).join(per, "probability_band", "left").select(
        "band_order", "probability_band",
        F.coalesce("deals", F.lit(0).cast("long")).alias("deals"),
        F.coalesce("_sum", F.lit(0.0)).alias("pipeline"),
    )
    w = Window.orderBy("band_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.select("band_order", "probability_band", "deals", "pipeline",
                       F.sum("pipeline").over(w).alias("running_pipeline"))


def coverage_status(c):
    c = X.col(c)
    return (
        F.when(c < config.COVERAGE_AMBER, "red").when(c <= config.COVERAGE_GREEN, "amber")
        .when(c.isNotNull(), "green")
    )


def revenue_forecast(scored: DataFrame) -> DataFrame:
    open_scored = is_open() & has_score()
    agg = scored.rollup("division").agg(
        F.grouping("division").alias("_g"),
        F.sum(F.when(is_won_deal(), F.col("amount"))).alias("actual_closed_revenue"),
        F.sum(F.when(is_open(), F.col("amount"))).alias("open_pipeline"),
        F.sum(F.when(open_scored, F.col("amount") * F.col("win_probability"))).alias("weighted_pipeline"),
        F.count_if(is_open() & (F.col("win_predicted") == F.lit(True))).alias("predicted_closures"),
    )
    cov = X.safe_divide("weighted_pipeline", "actual_closed_revenue")
    return agg.select(
        "division", (F.col("_g") == 1).alias("is_total"), "actual_closed_revenue", "open_pipeline",
        "weighted_pipeline", cov.alias("pipeline_coverage"), coverage_status(cov).alias("coverage_status"),
        "predicted_closures",
    )


def win_rate_by_segment(opps: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select(F.col("user_id").alias("_uid"), "seniority_level")
    closed = opps.where(is_closed())
    j = closed.join(u, closed["owner_user_id"] == u["_uid"], "left")
    level = F.coalesce(F.col("seniority_level"), F.lit(config.DEFAULTS["seniority_level"]))
    labels = []
    for k, v in config.SENIORITY_LABELS.items():
        labels += [F.lit(k), F.lit(v)]
    seniority = F.coalesce(F.try_element_at(F.create_map(*labels), level), level.cast("string"))
    division = F.when(F.col("division").isin(config.DIVISIONS), F.col("division")).otherwise("Unknown")
    rows = j.select(
        "is_won",
        F.explode(F.array(
            F.struct(F.lit("division").alias("segment_type"), division.alias("segment")),
            F.struct(F.lit("seniority").alias("segment_type"), seniority.alias("segment")),
        )).alias("_s"),
    ).select("is_won", "_s.segment_type", "_s.segment")
    return rows.groupBy("segment_type", "segment").agg(
        F.avg(F.col("is_won").cast("double")).alias("win_rate"),
        F.count(F.lit(1)).alias("deals"),
    )


def latest_retrieval(llm: DataFrame) -> DataFrame:
    """Latest retrieval-scorer row per normalized deal id: greatest date, then
    greatest probability, then greatest reasoning (remaining columns break ties)."""
    h = llm.withColumn("opportunity_id", X.norm_id("opportunity_id"))
    w = Window.partitionBy("opportunity_id").orderBy(
        F.col("prediction_date").desc_nulls_last(), F.col("llm_win_probability").desc_nulls_last(),
        F.col("llm_reasoning").desc_nulls_last(), F.col("llm_probability_band").desc_nulls_last(),
        F.col("raw_llm_response").desc_nulls_last(), F.col("similar_deal_ids").desc_nulls_last(),
        F.col("llm_model_used").desc_nulls_last(), F.col("similar_deals_count").desc_nulls_last(),
    )
    return h.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def retrieval_briefing(opps: DataFrame, llm_latest: DataFrame, selection) -> DataFrame:
    spark = opps.sparkSession
    sel = _selection(spark, selection)
    chosen = opps.select("opportunity_id").join(F.broadcast(sel), F.col("opportunity_id") == F.col("_sel"),
                                                "left_semi")
    l = llm_latest.select(F.col("opportunity_id").alias("_lid"), "llm_win_probability",
                          "llm_probability_band", "llm_reasoning")
    detail = chosen.join(l, chosen["opportunity_id"] == l["_lid"], "left")
    cols = ["opportunity_id", "llm_win_probability", "llm_probability_band", "llm_reasoning"]
    agg = detail.agg(
        F.count_distinct("opportunity_id").alias("selected_deals"),
        F.max_by(F.struct(*cols), F.col("opportunity_id")).alias("_one"),
    )
    return agg.select(
        "selected_deals",
        *[F.when(F.col("selected_deals") == 1, F.col(f"_one.{c}")).alias(c) for c in cols],
    )


def retrieval_weighted_open_value(opps: DataFrame, llm_latest: DataFrame) -> DataFrame:
    l = llm_latest.select(F.col("opportunity_id").alias("_lid"), "llm_win_probability")
    j = opps.where(is_open()).join(l, opps["opportunity_id"] == l["_lid"], "inner")
    return j.groupBy("division").agg(
        F.sum(F.col("amount") * F.col("llm_win_probability")).alias("llm_weighted_pipeline"),
        F.count(F.lit(1)).alias("scored_open_deals"),
    )


def compare_models(ml_latest: DataFrame, llm_latest: DataFrame, run_date: _dt.date,
                   max_delta: float = config.MAX_MODEL_DELTA) -> DataFrame:
    """Latest classifier and retrieval scores side by side for deals scored by both."""
    a = ml_latest.select("opportunity_id", F.col("win_probability").alias("xgb_win_probability"),
                         F.col("probability_band").alias("xgb_probability_band"))
    b = llm_latest.select(F.col("opportunity_id").alias("_lid"), "llm_win_probability",
                          "llm_probability_band", "llm_reasoning")
    j = a.join(b, a["opportunity_id"] == b["_lid"], "inner")
    x, y = F.col("xgb_win_probability"), F.col("llm_win_probability")
    delta = F.abs(x - y)
    return j.select(
        "opportunity_id", X.as_of_lit(run_date).alias("comparison_date"),
        "xgb_win_probability", "xgb_probability_band", "llm_win_probability", "llm_probability_band",
        delta.alias("probability_delta"),
        F.coalesce(F.col("xgb_probability_band") == F.col("llm_probability_band"), F.lit(False))
        .alias("models_agree"),
        F.coalesce(delta > max_delta, F.lit(False)).alias("disagreement_flag"),
        F.when(F.abs(x - 0.5) > F.abs(y - 0.5), "XGB").otherwise("LLM").alias("higher_confidence_model"),
        "llm_reasoning",
    )


def model_agreement(comparison: DataFrame) -> DataFrame:
    return comparison.agg(
        F.count(F.lit(1)).alias("deals_compared"),
        F.avg(F.col("models_agree").cast("double")).alias("agreement_rate"),
        F.count_if(F.col("disagreement_flag")).alias("high_disagreement_deals"),
        F.avg("probability_delta").alias("avg_model_delta"),
        F.max("probability_delta").alias("max_model_delta"),
    )


def disagreement_review(comparison: DataFrame) -> DataFrame:
    flagged = comparison.where(F.col("disagreement_flag"))
    return with_rank(flagged, "review_rank", "probability_delta", "opportunity_id").select(
        "review_rank", "opportunity_id", "xgb_win_probability",
        "xgb_probability_band", "llm_win_probability", "llm_probability_band", "probability_delta",
        "higher_confidence_model", "llm_reasoning",
    )


def model_trend_line(comparison: DataFrame) -> DataFrame:
    x, y = F.col("xgb_win_probability"), F.col("llm_win_probability")
    agg = comparison.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(x).alias("_nx"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_icpt"),
        F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"), F.regr_sxy(y, x).alias("_sxy"),
    )
    ok = F.col("_nx") >= 2
    r = F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))
    return agg.select(
        "n", F.when(ok, F.col("_slope")).alias("slope"), F.when(ok, F.col("_icpt")).alias("intercept"),
        F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0), r).alias("r"),
    )


def probability_history(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Each prediction with the stage its deal was in on that date and the change since the last run.

    Transitions and predictions are merged into one per-deal event sequence; the
    stage is the last transition seen up to each prediction, an as-of join done
    with one window per deal instead of a range join.
    """
    preds = predictions.withColumn("opportunity_id", X.norm_id("opportunity_id")).distinct()
    p = preds.select(
        "opportunity_id", F.col("prediction_date").alias("_d"), F.lit(1).alias("_kind"),
        F.lit(None).cast("int").alias("_so"), F.lit(None).cast("string").alias("_sid"),
        F.lit(None).cast("struct<stage:string>").alias("_stage"),
        "scored_at", "model_version", "prediction_date", "win_probability",
    )
    t = history.where(F.col("stage_entered_date").isNotNull()).select(
        "opportunity_id", F.col("stage_entered_date").alias("_d"), F.lit(0).alias("_kind"),
        F.col("stage_order").alias("_so"), F.col("stage_history_id").alias("_sid"),
        F.struct(F.col("to_stage").alias("stage")).alias("_stage"),  # the latest counts even if its stage is NULL
        F.lit(None).cast("timestamp_ntz").alias("scored_at"), F.lit(None).cast("string").alias("model_version"),
        F.lit(None).cast("date").alias("prediction_date"), F.lit(None).cast("double").alias("win_probability"),
    )
    events = p.unionByName(t)
    asof = Window.partitionBy("opportunity_id").orderBy("_d", "_kind", "_so", "_sid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    staged = events.withColumn("stage", F.last("_stage", ignorenulls=True).over(asof)["stage"]).where(F.col("_kind") == 1)
    runs = Window.partitionBy("opportunity_id").orderBy(
        "scored_at", X.model_version_number(F.col("model_version")), "model_version", "win_probability")
    prev = F.lag("win_probability").over(runs)
    return staged.select(
        "opportunity_id", "scored_at", "model_version", "prediction_date", "stage", "win_probability",
        prev.alias("previous_probability"), (F.col("win_probability") - prev).alias("probability_change"),
    )
