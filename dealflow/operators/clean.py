"""Silver layer: one current, typed, normalized row per entity id.

Each cleaner normalizes the id first, then keeps the newest version per id
(latest valid date, NULL or unparseable last). Remaining ties, such as exact
copies or two spellings of one id on the same day, go to the row whose raw
values are greatest column by column in table order, NULL lowest, so the
result never depends on file order. The dedup is one shuffle on the
normalized id; Spark's window group limit keeps only the top row per id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow import config
from dealflow.functions import columns as X

DF = config.DEFAULTS


def dedup_latest(df: DataFrame, key: str | Column, order: str | Column,
                 tie_cols: list[str] | None = None) -> DataFrame:
    """Keep the newest row per key: ``order`` descending with NULL last, then ties."""
    tie_cols = df.columns if tie_cols is None else tie_cols
    w = Window.partitionBy(X.col(key)).orderBy(
        X.col(order).desc_nulls_last(), *[F.col(f"`{c}`").desc_nulls_last() for c in tie_cols]
    )
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _clean(raw: DataFrame, key: str, order_col: str, outputs: list[Column],
           loaded_at: Column | None = None, unique: bool = False) -> DataFrame:
    tie_cols = list(raw.columns)
    staged = raw.withColumn("_key", X.norm_id(key)).withColumn("_order", X.parse_date(order_col))
    latest = staged if unique else dedup_latest(staged, "_key", "_order", tie_cols)
    # The first output is the id; taking it from the dedup key keeps the
    # key's hash partitioning visible to later joins and aggregations.
    stamp = F.current_timestamp() if loaded_at is None else loaded_at
    return latest.select(F.col("_key").alias(key), *outputs[1:], stamp.alias("_loaded_at"))


def _int(c: str, default=None) -> Column:
    return (X.to_int(c) if default is None else X.cast_with_default(c, "int", default)).alias(c)


def _trim(c: str) -> Column:
    return F.trim(F.col(c)).alias(c)


def _upper(c: str) -> Column:
    return X.norm_id(c).alias(c)


def _lower(c: str) -> Column:
    return X.norm_lower(c).alias(c)


def _date(c: str, name: str | None = None) -> Column:
    return X.parse_date(c).alias(name or c)


def _double(c: str) -> Column:
    return F.col(c).cast("double").alias(c)


def clean_accounts(raw: DataFrame) -> DataFrame:
    return _clean(raw, "account_id", "created_date", [
        _upper("account_id"), _trim("account_name"), _upper("industry"), _upper("country"),
        _upper("region"), _upper("annual_revenue_band"), _upper("account_type"),
        _int("account_tier", DF["account_tier"]),
        _int("number_of_employees", DF["number_of_employees"]),
        _int("is_active", DF["is_active"]),
        _date("created_date"), _date("last_activity_date"),
    ])


def clean_contacts(raw: DataFrame) -> DataFrame:
    return _clean(raw, "contact_id", "created_date", [
        _upper("contact_id"), _upper("account_id"), _trim("first_name"), _trim("last_name"),
        _lower("email"), _trim("job_title"), _upper("department"),
        _int("is_primary_contact", DF["is_primary_contact"]),
        _int("is_decision_maker", DF["is_decision_maker"]),
        _date("created_date"), _int("is_active", DF["is_active"]),
    ])


def clean_users(raw: DataFrame) -> DataFrame:
    return _clean(raw, "user_id", "hire_date", [
        _upper("user_id"), _trim("first_name"), _trim("last_name"), _lower("email"), _trim("role"),
        X.canonical_division("division").alias("division"), _upper("region"),
        _int("seniority_level", DF["seniority_level"]), _date("hire_date"),
        _int("is_active", DF["is_active"]), _upper("manager_id"),
        _int("target_deals_per_year", DF["target_deals_per_year"]),
    ])


def clean_products(raw: DataFrame) -> DataFrame:
    return _clean(raw, "product_id", "created_date", [
        _upper("product_id"), _trim("product_name"), _trim("product_category"),
        X.canonical_division("division").alias("division"), _double("standard_unit_price"),
        _lower("unit_type"), _double("price_range_low"), _double("price_range_high"),
        _int("is_active", DF["is_active"]), _date("created_date", "catalogue_added_date"),
    ])


def clean_opportunities(raw: DataFrame, as_of: _dt.date = config.AS_OF,
                        loaded_at: Column | None = None) -> DataFrame:
    """``loaded_at`` replaces the load time, for tables that track when each row changed."""
    cleaned = _clean(raw, "opportunity_id", "created_date", [
        _upper("opportunity_id"), _trim("opportunity_name"), _upper("account_id"),
        _upper("primary_contact_id"), _upper("owner_user_id"),
        X.canonical_division("division").alias("division"), _upper("region"),
        _trim("deal_type"), _trim("lead_source"), _trim("stage"), _double("amount"),
        F.coalesce(F.col("discount_pct").cast("double"), F.lit(DF["discount_pct"])).alias("discount_pct"),
        _int("probability_manual"), _date("created_date"), _date("expected_close_date"),
        _date("close_date_actual"), _int("is_won"), _trim("lost_reason"),
        _int("is_renewal", DF["is_renewal"]), _int("fiscal_year"), _trim("fiscal_quarter"),
        _int("is_open", DF["is_open"]),
    ], loaded_at)
    day0 = X.as_of_lit(as_of)
    return cleaned.select(
        *[c for c in cleaned.columns if c != "_loaded_at"],
        F.datediff(F.coalesce("close_date_actual", day0), "created_date").alias("total_days_in_funnel"),
        F.datediff(day0, "expected_close_date").alias("days_overdue"),
        "_loaded_at",
    )


def clean_line_items(raw: DataFrame) -> DataFrame:
    return _clean(raw, "line_item_id", "created_date", [
        _upper("line_item_id"), _upper("opportunity_id"), _upper("product_id"),
        _trim("line_item_name"), _trim("line_item_type"), _lower("unit_type"),
        _double("unit_price"), _int("quantity"), _double("gross_amount"),
        _double("discount_applied_pct"), _double("net_amount"),
        _int("is_negotiated", DF["is_negotiated"]), _date("created_date"),
    ])


def clean_stage_history(raw: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    order_pairs = []
    for stage, pos in config.STAGE_ORDER.items():
        order_pairs += [F.lit(stage), F.lit(pos)]
    entered = X.parse_date("stage_entered_date")
    exited = X.parse_date("stage_exited_date")
    filled_days = F.coalesce(
        X.to_int("days_in_stage"),
        F.datediff(F.coalesce(exited, X.as_of_lit(as_of)), entered),
    )
    return _clean(raw, "stage_history_id", "stage_entered_date", [
        _upper("stage_history_id"), _upper("opportunity_id"), _trim("from_stage"), _trim("to_stage"),
        entered.alias("stage_entered_date"), exited.alias("stage_exited_date"),
        filled_days.alias("days_in_stage"), _upper("changed_by_user_id"),
        _int("is_regression", DF["is_regression"]),
        F.coalesce(F.try_element_at(F.create_map(*order_pairs), F.trim("to_stage")), F.lit(0))
        .cast("int").alias("stage_order"),
    ])


def clean_activities(raw: DataFrame, unique: bool = False) -> DataFrame:
    """``unique`` rows are the newest of their ids already, so they are not shuffled to find those."""
    outcome = F.col("outcome")
    return _clean(raw, "activity_id", "activity_date", [
        _upper("activity_id"), _upper("opportunity_id"), _upper("user_id"), _trim("activity_type"),
        _trim("subject"), _date("activity_date"), _int("duration_minutes"), _trim("outcome"),
        _int("is_outbound", DF["is_outbound"]),
        _int("days_since_deal_created", DF["days_since_deal_created"]),
        F.when(outcome.ilike("%positive%"), 1).otherwise(0).alias("is_positive_outcome"),
        F.when(outcome.ilike("%negative%"), 1).otherwise(0).alias("is_negative_outcome"),
    ], unique=unique)


def clean_contracts(raw: DataFrame) -> DataFrame:
    return _clean(raw, "contract_id", "signed_date", [
        _upper("contract_id"), _upper("opportunity_id"), _upper("account_id"),
        _date("contract_start_date"), _date("contract_end_date"),
        _int("contract_duration_months", DF["contract_duration_months"]),
        _double("contract_value"), _trim("payment_terms"), _date("signed_date"),
        _upper("contract_status"), _int("has_royalty_clause", DF["has_royalty_clause"]),
        _double("royalty_pct"), _double("royalty_threshold_usd"),
        _int("number_of_revisions", DF["number_of_revisions"]),
    ])


# Cleaned table name -> (raw table, cleaner, id column, takes as_of)
SILVER_TABLES = {
    "stg_crm_accounts": ("crm_accounts", clean_accounts, "account_id", False),
    "stg_crm_contacts": ("crm_contacts", clean_contacts, "contact_id", False),
    "stg_crm_users": ("crm_users", clean_users, "user_id", False),
    "stg_crm_products": ("crm_products", clean_products, "product_id", False),
    "stg_crm_opportunities": ("crm_opportunities", clean_opportunities, "opportunity_id", True),
    "stg_crm_line_items": ("crm_opportunity_line_items", clean_line_items, "line_item_id", False),
    "stg_crm_stage_history": ("crm_opportunity_stage_history", clean_stage_history, "stage_history_id", True),
    "stg_crm_activities": ("crm_activities", clean_activities, "activity_id", False),
    "stg_crm_contracts": ("crm_contracts", clean_contracts, "contract_id", False),
}
