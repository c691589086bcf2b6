"""Operators on small rows built here, checked against brute force or exact round trips."""

import datetime as dt
import itertools
import math
import os
import shutil
import tempfile
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow import config
from dealflow.functions import columns as X
from dealflow.operators import clean as C
from dealflow.operators import marts as M
from dealflow.operators import metrics as MT
from dealflow.sources.crm import RAW_SCHEMAS


def test_parse_date_accepts_only_iso_days(spark):
    df = spark.createDataFrame(
        [("2024-02-29",), ("2023-02-30",), ("31/12/2022",), ("",), ("N/A",), (None,), ("2024-1-05",)], "d string")
    got = [r[0] for r in df.select(X.parse_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_probability_band_edges(spark):
    df = spark.createDataFrame([(0.7,), (0.6999,), (0.4,), (0.0,), (None,), (float("nan"),)], "p double")
    got = [r[0] for r in df.select(X.probability_band("p")).collect()]
    assert got == ["HIGH", "MEDIUM", "MEDIUM", "LOW", None, None]


def _raw_accounts(spark, rows):
    schema = RAW_SCHEMAS["crm_accounts"]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_clean_accounts_dedups_normalized_ids(spark):
    raw = _raw_accounts(spark, [
        {"account_id": " acc-1", "account_name": "Old", "created_date": "2020-01-01"},
        {"account_id": "ACC-1 ", "account_name": "New", "created_date": "2021-05-05", "industry": " media "},
        {"account_id": "acc-1", "account_name": "Broken date", "created_date": "2022-02-30"},
        # Exact copies and a same-day tie broken by the greater raw value.
        {"account_id": "ACC-2", "account_name": "A", "created_date": "2019-01-01"},
        {"account_id": "ACC-2", "account_name": "A", "created_date": "2019-01-01"},
        {"account_id": "ACC-2", "account_name": "B", "created_date": "2019-01-01"},
        {"account_id": None, "account_name": "No id", "created_date": "2019-01-01"},
    ])
    out = {r["account_id"]: r for r in C.clean_accounts(raw).collect()}
    assert set(out) == {"ACC-1", "ACC-2", None}
    assert out["ACC-1"]["account_name"] == "New"
    assert out["ACC-1"]["industry"] == "MEDIA"
    assert out["ACC-1"]["account_tier"] == 3 and out["ACC-1"]["is_active"] == 1
    assert out["ACC-2"]["account_name"] == "B"


def test_latest_prediction_compares_versions_as_numbers(spark):
    ts = dt.datetime(2024, 12, 1, 6, 0)
    schema = RAW_SCHEMAS["ml_predictions"]
    rows = [
        ("opp-1", dt.date(2024, 12, 1), "v9", 0.9, True, "HIGH", "", "", ts),
        (" OPP-1", dt.date(2024, 12, 1), "v10", 0.2, False, "LOW", "", "", ts),
        ("OPP-2", dt.date(2024, 11, 1), "v12", 0.5, True, "MEDIUM", "a", "b", ts - dt.timedelta(days=30)),
        ("OPP-2", dt.date(2024, 12, 1), "v1", 0.3, False, "LOW", "a", "b", ts),
        ("OPP-2", dt.date(2024, 12, 1), "v1", 0.3, False, "LOW", "a", "b", ts),
    ]
    got = {r["opportunity_id"]: r for r in M.latest_predictions(spark.createDataFrame(rows, schema)).collect()}
    assert got["OPP-1"]["model_version"] == "v10"
    assert got["OPP-2"]["model_version"] == "v1" and got["OPP-2"]["win_probability"] == 0.3
    assert len(got) == 2


@pytest.fixture(scope="module")
def scores(spark):
    rng = np.random.default_rng(7)
    n = 400
    p = np.round(rng.random(n), 2)  # rounding makes many ties
    y = (rng.random(n) < p).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(p, y)], "p double, y int")
    return df, p, y


def test_roc_auc_matches_all_pairs(scores):
    df, p, y = scores
    pos, neg = p[y == 1], p[y == 0]
    want = np.mean([1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg)])
    r = MT.roc_auc(df).collect()[0]
    assert (r["positives"], r["negatives"]) == (len(pos), len(neg))
    assert math.isclose(r["auc"], want, rel_tol=1e-12)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.8, 1)], "p double, y int")
    assert MT.roc_auc(df).collect()[0]["auc"] is None


def test_roc_curve_points_match_direct_counts(scores):
    df, p, y = scores
    got = {r["score"]: (r["fpr"], r["tpr"]) for r in MT.roc_curve(df).collect()}
    for s in np.unique(p):
        assert got[float(s)] == pytest.approx(
            (np.sum((p >= s) & (y == 0)) / np.sum(y == 0), np.sum((p >= s) & (y == 1)) / np.sum(y == 1)))


def test_csv_extracts_load_like_parquet(spark, small_dir):
    from dealflow.sources.crm import ingest_csv_dir, read_raw

    work = tempfile.mkdtemp(prefix="csv-in-")
    names = ["crm_accounts", "crm_opportunities", "crm_activities"]
    for n in names:
        raw = read_raw(spark, small_dir, n)
        # Upper-cased header in reversed order: columns are matched by name, not position.
        shuffled = raw.select(*[F.col(c).alias(c.upper()) for c in reversed(raw.columns)])
        shuffled.coalesce(1).write.option("header", True).option("escape", '"') \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(f"{work}/parts/{n}")
        part = [f for f in os.listdir(f"{work}/parts/{n}") if f.endswith(".csv")][0]
        os.makedirs(f"{work}/in", exist_ok=True)
        shutil.copy(f"{work}/parts/{n}/{part}", f"{work}/in/{n}.csv")
    with open(f"{work}/in/notes.txt", "w") as fh:
        fh.write("not a table")
    loaded = ingest_csv_dir(spark, f"{work}/in", f"{work}/bronze")
    assert sorted(loaded) == sorted(names)
    for n in names:
        want = read_raw(spark, small_dir, n)
        got = loaded[n].select(*want.columns)
        # CSV keeps NULL and empty text apart only through quoting; compare with empty text as NULL.
        def blank_as_null(df):
            return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                               if t == "string" else F.col(c) for c, t in df.dtypes])
        g, w = blank_as_null(got), blank_as_null(want)
        assert g.count() == w.count()
        assert g.exceptAll(w).count() == 0 and w.exceptAll(g).count() == 0
