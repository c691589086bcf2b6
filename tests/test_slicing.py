"""Slices and status bands on small, hand-made rows."""

import datetime as dt

from dealflow.operators import slicing
from dealflow.plans import reporting

DEALS = "division string, created_date date, close_date_actual date, expected_close_date date, is_open int, is_won int, amount double, win_probability double"


def deals(spark):
    y, z = dt.date(2022, 2, 3), dt.date(2023, 3, 1)
    rows = [("A", y, z, z, 0, 1, 5.0, None), ("A", y, z, z, 0, 0, 5.0, None), ("A", z, z, z, 0, 1, 7.0, 0.5), ("A", z, None, z, 1, None, 10.0, 0.5),
            ("A", z, None, z, 1, None, 4.0, None), (None, None, None, None, 1, None, None, 0.5), (None, None, None, None, 0, 1, 1.0, 0.5)]
    df = spark.createDataFrame(rows, DEALS)
    none = spark.createDataFrame([], "account_id string, user_id string")
    return slicing.sliceable_deals(df, none, none, set())


def test_slices_with_the_year_before(spark):
    quarter = dt.date(2023, 1, 1)
    got = slicing.slice_deals(deals(spark), ["division", "created_quarter"], {"created_year": [2023, None]}).collect()
    assert {tuple(r) for r in got} == {("A", quarter, 2, 14.0, 5.0, 1, 1, 1.0, 0.5), (None, None, 1, None, None, 1, 1, 1.0, None)}
    got = slicing.slice_deals(deals(spark), ["division"], {"division": ["A"]}).collect()
    assert [tuple(r) for r in got] == [("A", 2, 14.0, 5.0, 3, 2, 2 / 3, None)]


def test_slices_keep_every_deal(spark, small_dir):
    total = reporting.CrmInputs(spark, small_dir).opportunities.where("is_won IS NOT NULL").count()
    assert reporting.star_slice(spark, small_dir).agg({"closed_deals": "sum"}).first()[0] == total


def test_limits_of_bands(spark):
    want = [("win_probability", 0.34, "red"), ("win_probability", 0.35, "amber"), ("win_probability", 0.6, "amber"), ("win_probability", 0.61, "green"),
            ("open_deals", 30.0, "green"), ("open_deals", 31.0, "red"), ("max_days_silent", 60.0, "green"), ("max_days_silent", 90.0, "amber"),
            ("pipeline_coverage", None, None), ("unknown", 1.0, None)]
    values = spark.createDataFrame([(m, str(i), v) for i, (m, v, _) in enumerate(want)], "measure string, subject string, value double")
    got = slicing.with_status(values, spark.createDataFrame(slicing.BANDS, slicing.BAND_SCHEMA)).collect()
    assert {int(r["subject"]): r["status"] for r in got} == {i: s for i, (_, _, s) in enumerate(want)}


def test_every_measure_has_a_status(spark, small_dir):
    got = reporting.status_bands(spark, small_dir)
    assert got.count() == got.select("measure", "subject").distinct().count()
    assert {r[0] for r in got.where("status IS NOT NULL").select("measure").distinct().collect()} >= {"win_probability", "pipeline_coverage", "open_deals"}
