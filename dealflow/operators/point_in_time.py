"""Leak-free deal features, as known on the day each deal entered a given stage.

The regular feature table describes each deal with values that are only known
once it has closed (days in funnel, contract revisions, the agent's current
record). Here every deal that reached the snapshot stage (Negotiation by
default) gets one row of what was known on its first day in that stage:

* the deal's own attributes and how long it took to get there, with amount and
  discount of the version that the warehouse held at the end of that day;
* its activities, dated and arrived by then, and its line items and stage moves
  dated on or before the snapshot;
* the owner's and the client's record over deals closed strictly before the
  snapshot, overall and in the trailing twelve months.

Raw rows are cut off at the snapshot before they are cleaned, so a later version
of a row can't displace the one that was known. No close date, contract or later
event of the deal is read, so adding or changing rows after a snapshot leaves
its features unchanged. The outcome is kept only as the
label ``target_is_won``.

The prior-record lookups are as-of sums per key (agent or client). One key may
own a large share of all deals, so they are never computed over one group per
key: closes are first reduced to one row per (key, day), running totals are
taken per key over months (at most one row per calendar month) and within each
(key, month) over days, and each snapshot adds its month's carry to its
position inside the month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions import columns as X
from dealflow.operators.clean import clean_accounts, clean_activities, clean_line_items, clean_stage_history, clean_users
from dealflow.operators.features import category_code_columns, deal_value_log
from dealflow.operators.rollups import minimum_guarantee_line, usage_rights_line
from dealflow.operators.versions import current_on

SNAPSHOT_STAGE = "Negotiation"
TRAILING_MONTHS = 12


def snapshot_dates(history: DataFrame, stage: str = SNAPSHOT_STAGE) -> DataFrame:
    """(opportunity_id, snapshot_date): the first day each deal entered ``stage``."""
    return (history.where((F.col("to_stage") == stage) & F.col("stage_entered_date").isNotNull()
                          & F.col("opportunity_id").isNotNull())
            .groupBy("opportunity_id").agg(F.min("stage_entered_date").alias("snapshot_date")))


def prior_sums(events: DataFrame, probes: DataFrame, measures: list[str]) -> DataFrame:
    """Per probe, the sums of ``measures`` over events of its key dated strictly before it.

    ``events`` has (key, day, *measures); ``probes`` has (probe_id, key, day).
    Returns (probe_id, *measures), zero where nothing came before.
    """
    zeros = [F.lit(0).cast("long").alias(m) for m in measures]
    daily = events.groupBy("key", "day").agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    month = F.trunc("day", "month")
    # Per (key, month): the month's own totals, plus a zero row for every month a probe falls in.
    monthly = (
        daily.groupBy("key", month.alias("month")).agg(*[F.sum(m).alias(m) for m in measures])
        .unionByName(probes.select("key", month.alias("month"), *zeros))
        .groupBy("key", "month").agg(*[F.sum(m).alias(m) for m in measures])
    )
    before_month = Window.partitionBy("key").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carry = monthly.select(
        "key", "month", *[F.coalesce(F.sum(m).over(before_month), F.lit(0)).alias(f"_c_{m}") for m in measures])
    # Within a month: a probe sorts before the events of its own day, so only earlier days count.
    rows = (
        daily.select(F.lit(None).cast(probes.schema["probe_id"].dataType).alias("probe_id"), "key", "day",
                     F.lit(1).alias("_kind"), *measures)
        .unionByName(probes.select("probe_id", "key", "day", F.lit(0).alias("_kind"), *zeros))
        .withColumn("month", month)
    )
    within = Window.partitionBy("key", "month").orderBy("day", "_kind", "probe_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = rows.select("probe_id", "key", "month", "_kind",
                          *[F.sum(m).over(within).alias(f"_w_{m}") for m in measures]).where(F.col("_kind") == 0)
    return running.join(carry, ["key", "month"]).select(
        "probe_id", *[(F.col(f"_c_{m}") + F.col(f"_w_{m}")).alias(m) for m in measures])


def prior_record(deals: DataFrame, snaps: DataFrame, key: str, prefix: str) -> DataFrame:
    """Closed and won deals of each snapshot's ``key`` (owner or client) before the
    snapshot, overall and in the trailing twelve months, with the win rates."""
    closes = deals.where(F.col(key).isNotNull() & F.col("close_date_actual").isNotNull()
                         & F.col("is_won").isNotNull()).select(
        F.col(key).alias("key"), F.col("close_date_actual").alias("day"),
        F.lit(1).alias("closed"), F.col("is_won").cast("long").alias("won"))
    base = snaps.where(F.col(key).isNotNull()).select("opportunity_id", F.col(key).alias("key"), "snapshot_date")
    probes = base.select(F.struct("opportunity_id", F.lit(0).alias("lag")).alias("probe_id"), "key",
                         F.col("snapshot_date").alias("day")).unionByName(
        base.select(F.struct("opportunity_id", F.lit(1).alias("lag")).alias("probe_id"), "key",
                    F.add_months("snapshot_date", -TRAILING_MONTHS).alias("day")))
    sums = prior_sums(closes, probes, ["closed", "won"])
    now = sums.where(F.col("probe_id.lag") == 0).select(
        F.col("probe_id.opportunity_id").alias("opportunity_id"), "closed", "won")
    ago = sums.where(F.col("probe_id.lag") == 1).select(
        F.col("probe_id.opportunity_id").alias("opportunity_id"),
        F.col("closed").alias("_closed_ago"), F.col("won").alias("_won_ago"))
    j = now.join(ago, "opportunity_id")
    closed_12m = F.col("closed") - F.col("_closed_ago")
    won_12m = F.col("won") - F.col("_won_ago")
    return j.select(
        "opportunity_id",
        F.col("closed").alias(f"{prefix}_closed_before"),
        F.col("won").alias(f"{prefix}_won_before"),
        X.safe_divide("won", "closed").alias(f"{prefix}_win_rate_before"),
        closed_12m.alias(f"{prefix}_closed_12m"),
        won_12m.alias(f"{prefix}_won_12m"),
        X.safe_divide(won_12m, closed_12m).alias(f"{prefix}_win_rate_12m"),
    )


def known_then(raw: DataFrame, row_id: str, date_col: str, snaps: DataFrame, key: str, deal_key: str,
               undated: bool = False, arrival: str | None = None) -> DataFrame:
    """Raw rows that a deal's snapshot may use, each deal with its own, ready to be cleaned.

    A row belongs to the deals whose ``deal_key`` is its ``key``. It counts if it is
    dated on or before the snapshot (rows without a valid date only if ``undated``)
    and, with ``arrival``, had arrived by the end of that day. ``row_id`` gets the
    deal's id attached, so cleaning keeps the newest version per deal.
    """
    deals = snaps.select(F.col("opportunity_id").alias("_deal"), F.col(deal_key).alias("_key"), F.col("snapshot_date").alias("_day"))
    dated = X.parse_date(date_col)
    known = (dated.isNull() | (dated <= F.col("_day"))) if undated else dated <= F.col("_day")
    if arrival:
        known &= F.col(arrival) < F.date_add("_day", 1).cast("timestamp_ntz")
    rows = raw.join(deals, X.norm_id(key) == F.col("_key")).where(known)
    return rows.select(*[F.concat_ws("|", X.norm_id(c), "_deal").alias(c) if c == row_id else c for c in raw.columns])


def deal_part(row_id: str) -> Column:
    """The deal that ``known_then`` attached to an id."""
    return F.substring_index(row_id, "|", -1)


def point_in_time_features(opps: DataFrame, history: DataFrame, versions: DataFrame, raw_users: DataFrame,
                           raw_accounts: DataFrame, raw_lines: DataFrame, raw_history: DataFrame, raw_acts: DataFrame,
                           stage: str = SNAPSHOT_STAGE) -> DataFrame:
    """One row per deal that entered ``stage``: its features as of its first day there.

    ``opps`` and ``history`` are cleaned, ``versions`` are a deal's version periods,
    the other tables are raw. Amount and discount are NULL for a deal of which no
    version had arrived by then.
    """
    reached = snapshot_dates(history, stage).join(opps.drop("amount", "discount_pct"), "opportunity_id")
    priced = current_on(versions, reached.select("opportunity_id", "snapshot_date"), "snapshot_date").select(
        "opportunity_id", "amount", "discount_pct")
    snaps = reached.join(priced, "opportunity_id", "left")

    acts = clean_activities(known_then(raw_acts, "activity_id", "activity_date", reached, "opportunity_id", "opportunity_id",
                                       arrival="_ingested_at"))
    acts_by = acts.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("activities_before"),
        F.sum("is_positive_outcome").cast("long").alias("positive_activities_before"),
        F.sum("is_negative_outcome").cast("long").alias("negative_activities_before"),
        F.sum("is_outbound").cast("long").alias("outbound_activities_before"),
        F.sum("duration_minutes").cast("long").alias("activity_minutes_before"),
        F.max("activity_date").alias("_last_activity"))
    lines = clean_line_items(known_then(raw_lines, "line_item_id", "created_date", reached, "opportunity_id", "opportunity_id"))
    lines_by = lines.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("line_items_before"),
        F.sum("net_amount").alias("line_net_amount_before"),
        F.max(F.when(usage_rights_line(F.col("line_item_type")), 1).otherwise(0)).alias("has_usage_rights"),
        F.max(F.when(minimum_guarantee_line(F.col("line_item_type")), 1).otherwise(0)).alias("has_minimum_guarantee"))
    # Stage moves strictly before the snapshot day, so the entry itself is not counted.
    day_before = reached.withColumn("snapshot_date", F.date_sub("snapshot_date", 1))
    moves = clean_stage_history(known_then(raw_history, "stage_history_id", "stage_entered_date", day_before, "opportunity_id", "opportunity_id"))
    moves = moves.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("stage_moves_before"), F.sum("is_regression").cast("long").alias("regressions_before"))
    agent = prior_record(opps, snaps, "owner_user_id", "agent")
    client = prior_record(opps, snaps, "account_id", "client")
    u = clean_users(known_then(raw_users, "user_id", "hire_date", reached, "user_id", "owner_user_id", undated=True)).select(
        deal_part("user_id").alias("opportunity_id"), F.col("seniority_level").alias("agent_seniority_level"))
    a = clean_accounts(known_then(raw_accounts, "account_id", "created_date", reached, "account_id", "account_id", undated=True)).select(
        deal_part("account_id").alias("opportunity_id"), "account_tier", "number_of_employees")
    f = snaps
    for part in (acts_by, lines_by, moves, agent, client, u, a):
        f = f.join(part, "opportunity_id", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).alias(c)

    counts = ["activities_before", "positive_activities_before", "negative_activities_before",
              "outbound_activities_before", "activity_minutes_before", "line_items_before",
              "has_usage_rights", "has_minimum_guarantee", "stage_moves_before", "regressions_before",
              "agent_closed_before", "agent_won_before", "agent_closed_12m", "agent_won_12m",
              "client_closed_before", "client_won_before", "client_closed_12m", "client_won_12m"]
    return f.select(
        "opportunity_id", "snapshot_date", "owner_user_id", "account_id", "division",
        F.col("is_won").alias("target_is_won"),
        deal_value_log().alias("deal_value_log"),
        F.col("amount").alias("deal_value_raw"),
        (F.col("discount_pct") / 100.0).alias("discount_pct"),
        *category_code_columns(), "is_renewal",
        F.month("created_date").alias("created_month"),
        X.days_between("snapshot_date", "created_date").alias("days_to_snapshot"),
        X.fiscal_quarter_end("snapshot_date").alias("snapshot_in_quarter_end"),
        *[zero(c) for c in counts],
        F.coalesce(F.col("line_net_amount_before"), F.lit(0.0)).alias("line_net_amount_before"),
        F.coalesce(X.days_between("snapshot_date", "_last_activity"),
                   F.lit(config.DEFAULTS["days_since_activity"])).alias("days_since_activity"),
        X.safe_divide("positive_activities_before", "activities_before").alias("positive_activity_ratio"),
        "agent_win_rate_before", "agent_win_rate_12m", "client_win_rate_before", "client_win_rate_12m",
        (F.coalesce(F.col("client_closed_before"), F.lit(0)) == 0).cast("int").alias("client_is_new"),
        F.coalesce("agent_seniority_level", F.lit(config.DEFAULTS["seniority_level"])).alias("agent_seniority_level"),
        F.coalesce("account_tier", F.lit(config.DEFAULTS["account_tier"])).alias("account_tier"),
        "number_of_employees",
    )
