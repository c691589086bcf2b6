"""Declarative data-quality checks: unique, not NULL, accepted values, range, relationship.

Row-level checks of one table are evaluated in a single aggregation pass;
a uniqueness check is one partial aggregation on its column. Each check
reports how many rows (or, for uniqueness, how many values) violate it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.frames import union_all


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their count."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: list, where: str | None = None) -> DataFrame:
    """Rows whose non-NULL value is outside ``values`` (under an optional filter)."""
    rows = df.where(where) if where else df
    return rows.where(F.col(col).isNotNull() & ~F.col(col).isin(values))


def check_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows whose non-NULL value lies outside the inclusive range."""
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (F.col(col) < lo)
    if hi is not None:
        bad = bad | (F.col(col) > hi)
    return df.where(F.col(col).isNotNull() & bad)


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    keys = parent.select(F.col(key).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_pk"), "left_anti")


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    check: str  # unique | not_null | accepted_values | range
    values: tuple = field(default=())
    lo: float | None = None
    hi: float | None = None


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
])


def run_checks(tables: dict[str, DataFrame], suite: list[Check]) -> DataFrame:
    """Evaluate a suite; one row per check with its failure count, passing checks included."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in suite:
        by_table.setdefault(c.table, []).append(c)
    for name, checks in by_table.items():
        df = tables[name]
        row_checks = []
        for c in checks:
            x = F.col(c.column)
            if c.check == "not_null":
                row_checks.append((c, F.count_if(x.isNull())))
            elif c.check == "accepted_values":
                row_checks.append((c, F.count_if(x.isNotNull() & ~x.isin(list(c.values)))))
            elif c.check == "range":
                bad = F.lit(False)
                if c.lo is not None:
                    bad = bad | (x < c.lo)
                if c.hi is not None:
                    bad = bad | (x > c.hi)
                row_checks.append((c, F.count_if(x.isNotNull() & bad)))
            elif c.check == "unique":
                parts.append(
                    check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures")).select(
                        F.lit(name).alias("table_name"), F.lit(c.column).alias("column_name"),
                        F.lit("unique").alias("check_name"), F.col("failures").cast("long"),
                    )
                )
            else:
                raise ValueError(f"unknown check {c.check}")
        if row_checks:
            agg = df.agg(*[expr.alias(f"_c{i}") for i, (_, expr) in enumerate(row_checks)])
            rows = F.array(*[
                F.struct(F.lit(name).alias("table_name"), F.lit(c.column).alias("column_name"),
                         F.lit(c.check).alias("check_name"), F.col(f"_c{i}").cast("long").alias("failures"))
                for i, (c, _) in enumerate(row_checks)
            ])
            parts.append(agg.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAGING_SUITE = [
    Check("stg_crm_accounts", "account_id", "unique"),
    Check("stg_crm_accounts", "account_id", "not_null"),
    Check("stg_crm_accounts", "account_tier", "accepted_values", (1, 2, 3)),
    Check("stg_crm_contacts", "contact_id", "unique"),
    Check("stg_crm_contacts", "contact_id", "not_null"),
    Check("stg_crm_users", "user_id", "unique"),
    Check("stg_crm_users", "user_id", "not_null"),
    Check("stg_crm_users", "seniority_level", "accepted_values", (1, 2, 3, 4, 5)),
    Check("stg_crm_products", "product_id", "unique"),
    Check("stg_crm_products", "product_id", "not_null"),
    Check("stg_crm_opportunities", "opportunity_id", "unique"),
    Check("stg_crm_opportunities", "opportunity_id", "not_null"),
    Check("stg_crm_opportunities", "is_won", "accepted_values", (0, 1)),
    Check("stg_crm_line_items", "line_item_id", "unique"),
    Check("stg_crm_line_items", "line_item_id", "not_null"),
    Check("stg_crm_stage_history", "stage_history_id", "unique"),
    Check("stg_crm_stage_history", "stage_history_id", "not_null"),
    Check("stg_crm_activities", "activity_id", "unique"),
    Check("stg_crm_activities", "activity_id", "not_null"),
    Check("stg_crm_contracts", "contract_id", "unique"),
    Check("stg_crm_contracts", "contract_id", "not_null"),
]

# Surrogate keys of the star schema must be unique and present.
MART_KEYS = {
    "dim_account": "account_sk",
    "dim_user": "user_sk",
    "dim_product": "product_sk",
    "dim_date": "date_sk",
    "fact_opportunities": "opportunity_sk",
    "fact_line_items": "line_item_sk",
    "fact_stage_history": "stage_history_sk",
}

MART_SUITE = [Check(t, k, c) for t, k in MART_KEYS.items() for c in ("unique", "not_null")] + [
    Check("fact_opportunities", "is_open", "accepted_values", (0, 1)),
    Check("fact_opportunities", "is_won", "accepted_values", (0, 1)),
]

# Own keys of the marts and ids of the rollups: unique and present.
PUBLISHED_KEYS = {
    "dim_product": ("product_sk", "product_id"),
    "dim_account": ("account_sk", "account_id"),
    "dim_user": ("user_sk", "user_id"),
    "dim_date": ("date_sk", "date_day"),
    "fact_opportunities": ("opportunity_sk", "opportunity_id"),
    "fact_opportunities_scored": ("opportunity_sk", "opportunity_id"),
    "fact_line_items": ("line_item_sk", "line_item_id"),
    "fact_stage_history": ("stage_history_sk", "stage_history_id"),
    "int_agent_performance": ("agent_id",),
    "int_client_deal_history": ("account_id",),
    "int_deal_activity_summary": ("opportunity_id",),
    "int_deal_line_item_summary": ("opportunity_id",),
}

# Table -> {foreign key: (parent table, its key)}
FOREIGN_KEYS = {
    "fact_opportunities": {"account_sk": ("dim_account", "account_sk"), "user_sk": ("dim_user", "user_sk"),
                           "created_date_sk": ("dim_date", "date_sk")},
    "fact_line_items": {"opportunity_sk": ("fact_opportunities", "opportunity_sk"), "product_sk": ("dim_product", "product_sk")},
    "fact_stage_history": {"opportunity_sk": ("fact_opportunities", "opportunity_sk")},
}

PUBLISHED_SUITE = [Check(t, k, c) for t, keys in PUBLISHED_KEYS.items() for k in keys for c in ("unique", "not_null")] + [
    Check(t, k, "not_null") for t, keys in FOREIGN_KEYS.items() for k in keys] + [
    Check("fact_opportunities", "amount", "not_null"),
    Check("dim_product", "is_active", "accepted_values", (0, 1)),
    Check("dim_account", "account_tier", "accepted_values", (1, 2, 3)),
    Check("fact_opportunities", "is_won", "accepted_values", (0, 1)),
    Check("fact_opportunities_scored", "probability_band", "accepted_values", ("HIGH", "MEDIUM", "LOW")),
]


def checked_columns(name: str) -> list[str]:
    """The columns of a published table that its checks read."""
    return list(dict.fromkeys([*(c.column for c in PUBLISHED_SUITE if c.table == name), *FOREIGN_KEYS.get(name, {})]))


def check_foreign_keys(tables: dict[str, DataFrame], name: str, keys: dict[str, tuple[str, str]]) -> DataFrame:
    """Rows of one table whose keys name no parent, for all its foreign keys together.

    Its keys and those of the parents are tagged with the foreign key and grouped
    once. Rows are counted before the shuffle, so a key that many rows share
    reaches its group as a few counts.
    """
    child = tables[name].select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("column_name"), F.col(k).cast("string").alias("key")) for k in keys]))).select("*", F.lit(1).alias("n"), F.lit(0).alias("known"))
    parents = [tables[parent].select(F.lit(k).alias("column_name"), F.col(own).cast("string").alias("key"), F.lit(0).alias("n"), F.lit(1).alias("known"))
               for k, (parent, own) in keys.items()]
    found = union_all([child, *parents]).where("key IS NOT NULL").groupBy("column_name", "key").agg(
        F.sum("n").alias("n"), F.max("known").alias("known"))
    orphans = found.groupBy("column_name").agg(F.coalesce(F.sum(F.when(F.col("known") == 0, F.col("n"))), F.lit(0)).alias("failures"))
    # A key without any value has no group, but its check is reported all the same.
    all_keys = found.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, keys))).alias("column_name"))
    return all_keys.join(orphans, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", F.lit("relationships").alias("check_name"),
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))


def check_published(tables: dict[str, DataFrame]) -> DataFrame:
    """Every check of the marts and rollups with its failures, foreign keys included; failures don't stop it."""
    return union_all([run_checks(tables, PUBLISHED_SUITE), *[check_foreign_keys(tables, name, keys) for name, keys in FOREIGN_KEYS.items()]])


FEATURE_SUITE = [
    Check("ml_deal_features", "opportunity_id", "unique"),
    Check("ml_deal_features", "opportunity_id", "not_null"),
    Check("ml_deal_features", "ml_split", "accepted_values", ("train", "test", "score")),
    Check("ml_deal_features", "target_is_won", "accepted_values", (0, 1)),
    Check("ml_deal_features", "deal_type_encoded", "accepted_values", (-1, 0, 1, 2, 3)),
    Check("ml_deal_features", "division_encoded", "accepted_values", (-1, 0, 1, 2, 3)),
    Check("ml_deal_features", "region_encoded", "accepted_values", (-1, 0, 1, 2, 3, 4)),
    Check("ml_deal_features", "discount_risk_score", "accepted_values", (0, 1, 2, 3, 4)),
    Check("ml_deal_features", "account_tier", "accepted_values", (1, 2, 3)),
    Check("ml_deal_features", "agent_seniority_level", "accepted_values", (1, 2, 3, 4, 5)),
    Check("ml_deal_features", "discount_pct", "range", lo=0.0, hi=1.0),
    Check("ml_deal_features", "client_win_rate", "range", lo=0.0, hi=1.0),
    Check("ml_deal_features", "agent_trailing_12m_win_rate", "range", lo=0.0, hi=1.0),
    Check("ml_deal_features", "engagement_score", "range", lo=0.0, hi=1.0),
    Check("ml_deal_features", "positive_activity_ratio", "range", lo=0.0, hi=1.0),
    Check("ml_deal_features", "created_month", "range", lo=1, hi=12),
]


def orphan_references(deals: DataFrame, accounts: DataFrame, users: DataFrame,
                      children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Child rows whose key names no parent. ``children`` maps a cleaned child
    table name to (frame, id column); all four point at deals by opportunity_id."""
    parts = []

    def orphans(name, child, id_col, fk, parent, key):
        return check_relationship(child, fk, parent, key).select(
            F.lit(name).alias("child_table"), F.col(id_col).alias("child_id"),
            F.lit(fk).alias("fk_column"), F.col(fk).alias("fk_value"),
        )

    for name, (child, id_col) in children.items():
        parts.append(orphans(name, child, id_col, "opportunity_id", deals, "opportunity_id"))
    parts.append(orphans("stg_crm_opportunities", deals, "opportunity_id", "account_id", accounts, "account_id"))
    parts.append(orphans("stg_crm_opportunities", deals, "opportunity_id", "owner_user_id", users, "user_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_activity_report(raw_activities: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per arrival day: rows with a valid activity date, how many arrived more than
    ``lag_days`` after that date, and the largest lag. Raw rows, repeats included."""
    from dealflow.functions.columns import parse_date

    rows = raw_activities.select(
        parse_date("activity_date").alias("_d"), F.to_date("_ingested_at").alias("arrival_date")
    ).where(F.col("_d").isNotNull())
    lag = F.datediff("arrival_date", "_d")
    return rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count_if(lag > lag_days).alias("late"),
        F.max(lag).alias("max_lag_days"),
    )
