"""Raw CRM extracts and prediction histories: declared schemas and readers.

Every raw table is read by column name, case-insensitively and in any order,
and cast to the declared type, so a differently ordered or upper-cased export
loads the same way. Nothing is cleaned here; that is the silver layer's job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_accounts": _schema(
        ("account_id", S), ("account_name", S), ("industry", S), ("country", S), ("region", S),
        ("annual_revenue_band", S), ("account_type", S), ("account_tier", L),
        ("number_of_employees", L), ("is_active", L), ("created_date", S), ("last_activity_date", S),
    ),
    "crm_contacts": _schema(
        ("contact_id", S), ("account_id", S), ("first_name", S), ("last_name", S), ("email", S),
        ("job_title", S), ("department", S), ("is_primary_contact", L), ("is_decision_maker", L),
        ("created_date", S), ("is_active", L),
    ),
    "crm_users": _schema(
        ("user_id", S), ("first_name", S), ("last_name", S), ("email", S), ("role", S),
        ("division", S), ("region", S), ("seniority_level", L), ("hire_date", S), ("is_active", L),
        ("manager_id", S), ("target_deals_per_year", L),
    ),
    "crm_products": _schema(
        ("product_id", S), ("product_name", S), ("product_category", S), ("division", S),
        ("standard_unit_price", D), ("unit_type", S), ("price_range_low", D), ("price_range_high", D),
        ("is_active", L), ("created_date", S),
    ),
    "crm_opportunities": _schema(
        ("opportunity_id", S), ("opportunity_name", S), ("account_id", S), ("primary_contact_id", S),
        ("owner_user_id", S), ("division", S), ("region", S), ("deal_type", S), ("lead_source", S),
        ("stage", S), ("amount", D), ("discount_pct", D), ("probability_manual", L),
        ("created_date", S), ("expected_close_date", S), ("close_date_actual", S), ("is_won", D),
        ("lost_reason", S), ("is_renewal", L), ("fiscal_year", L), ("fiscal_quarter", S), ("is_open", L),
    ),
    "crm_opportunity_line_items": _schema(
        ("line_item_id", S), ("opportunity_id", S), ("product_id", S), ("line_item_name", S),
        ("line_item_type", S), ("unit_type", S), ("unit_price", D), ("quantity", L),
        ("gross_amount", D), ("discount_applied_pct", D), ("net_amount", D), ("is_negotiated", L),
        ("created_date", S),
    ),
    "crm_opportunity_stage_history": _schema(
        ("stage_history_id", S), ("opportunity_id", S), ("from_stage", S), ("to_stage", S),
        ("stage_entered_date", S), ("stage_exited_date", S), ("days_in_stage", L),
        ("changed_by_user_id", S), ("is_regression", L),
    ),
    "crm_activities": _schema(
        ("activity_id", S), ("opportunity_id", S), ("user_id", S), ("activity_type", S),
        ("subject", S), ("activity_date", S), ("duration_minutes", L), ("outcome", S),
        ("is_outbound", L), ("days_since_deal_created", L), ("_ingested_at", T.TimestampNTZType()),
    ),
    "crm_contracts": _schema(
        ("contract_id", S), ("opportunity_id", S), ("account_id", S), ("contract_start_date", S),
        ("contract_end_date", S), ("contract_duration_months", L), ("contract_value", D),
        ("payment_terms", S), ("signed_date", S), ("contract_status", S), ("has_royalty_clause", L),
        ("royalty_pct", D), ("royalty_threshold_usd", D), ("number_of_revisions", L),
    ),
    "crm_opportunity_changes": _schema(
        ("opportunity_id", S), ("version_no", L), ("extracted_at", T.TimestampNTZType()), ("stage", S),
        ("amount", D), ("discount_pct", D), ("expected_close_date", S), ("is_won", D), ("is_open", L),
    ),
    "ml_predictions": _schema(
        ("opportunity_id", S), ("prediction_date", T.DateType()), ("model_version", S),
        ("win_probability", D), ("win_predicted", B), ("probability_band", S),
        ("top_positive_factors", S), ("top_negative_factors", S), ("scored_at", T.TimestampNTZType()),
    ),
    "llm_predictions": _schema(
        ("opportunity_id", S), ("llm_win_probability", D), ("llm_probability_band", S),
        ("llm_reasoning", S), ("similar_deals_count", T.IntegerType()), ("similar_deal_ids", S),
        ("llm_model_used", S), ("raw_llm_response", S), ("prediction_date", T.DateType()),
    ),
}

CRM_TABLES = [
    "crm_accounts", "crm_contacts", "crm_users", "crm_products", "crm_opportunities",
    "crm_opportunity_line_items", "crm_opportunity_stage_history", "crm_activities", "crm_contracts",
]


def _fit(column: Column, kind: T.DataType) -> Column:
    """The value in the declared type, or NULL if it does not fit. Whole numbers may be
    written with a zero fraction, as tools that know only one number type do."""
    if isinstance(kind, T.IntegralType):
        number = column.try_cast("double")
        return F.coalesce(column.try_cast(kind), F.when(number == F.floor(number), number.try_cast(kind)))
    return column.try_cast(kind)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by case-insensitive name and cast them.

    Columns the source lacks and values that do not fit become NULL; extra source
    columns are dropped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(f"`{src}`").alias(f.name))
        else:
            cols.append(_fit(F.col(f"`{src}`"), f.dataType).alias(f.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of ``data_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else df


def read_csv_extract(spark: SparkSession, path: str, name: str, infer: bool = False,
                     multi_line: bool = True) -> DataFrame:
    """One CRM extract delivered as CSV with a header, conformed to its declared schema.

    Header names match the declared columns in any case and order. By default
    every field is read as text and cast by name, so a value that does not fit
    its type becomes NULL instead of failing the load; ``infer`` lets Spark
    derive the types from the file instead. Without line breaks inside fields,
    ``multi_line=False`` lets several tasks read one file.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
    df = reader.option("inferSchema", True).csv(path) if infer else reader.csv(path)
    return conform(df, RAW_SCHEMAS[name])


def ingest_csv_dir(spark: SparkSession, folder: str, bronze_dir: str) -> dict[str, DataFrame]:
    """Load every ``<table>.csv`` of ``folder`` whose name is a CRM table into a bronze
    Parquet table of the same name, replacing an earlier load. Other files are ignored."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    present = {s.getPath().getName() for s in fs.listStatus(root)}
    out = {}
    for name in CRM_TABLES:
        if f"{name}.csv" not in present:
            continue
        target = f"{bronze_dir.rstrip('/')}/{name}"
        read_csv_extract(spark, f"{folder.rstrip('/')}/{name}.csv", name).write.mode("overwrite").parquet(target)
        out[name] = spark.read.parquet(target)
    return out


NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
#: Types a text column may turn out to have, the first that fits all its values being taken.
INFERRED_TYPES = ["bigint", "double", "boolean", "date", "timestamp", "string"]


def fitting_types(value: Column) -> Column:
    """The types that a non-empty text fits, one bit each in the order of ``INFERRED_TYPES``."""
    day = value.rlike(DAY) & F.try_to_date(F.left(value, F.lit(10)), "yyyy-MM-dd").isNotNull()
    time = value.rlike(DAY + r"[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?$") & value.try_cast("timestamp_ntz").isNotNull()
    fits = [value.rlike("^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull(), value.rlike(NUMBER), value.rlike("^(?i:true|false)$"),
            day & (F.length(value) == 10), day & time, F.lit(True)]
    return reduce(Column.bitwiseOR, [F.when(fit, 1 << i).otherwise(0) for i, fit in enumerate(fits)])


def infer_schema(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Column names and types of ``<name>.csv`` in ``folder``, derived from all values of the whole files.

    A column has the first of ``INFERRED_TYPES`` that every non-empty value fits,
    so one value that doesn't fit changes it. Columns without values are strings.
    The types that fit are intersected within each task and then between tasks.
    Returns table_name, column_name in lower case, position from 1, data_type.
    """
    parts = []
    for name in names:
        rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{folder.rstrip('/')}/{name}.csv")
        texts = [F.col(f"`{c}`") for c in rows.columns]
        fit = rows.agg(*[F.bit_and(F.when(F.length(c) > 0, fitting_types(c))).alias(f"_{i}") for i, c in enumerate(texts)])
        parts.append(fit.select(F.inline(F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(c.lower()).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_{i}").alias("fits"))
            for i, c in enumerate(rows.columns)]))))
    first = [F.when(F.col("fits").bitwiseAND(1 << i) != 0, kind) for i, kind in enumerate(INFERRED_TYPES)]
    return reduce(DataFrame.unionAll, parts).select("table_name", "column_name", "position", F.coalesce(*first, F.lit("string")).alias("data_type"))
