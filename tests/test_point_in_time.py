"""Point-in-time features: as-of sums equal a brute-force count, and nothing after
a snapshot changes it."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dealflow.functions.columns import parse_date
from dealflow.operators import point_in_time as PIT
from dealflow.operators.versions import deal_versions
from dealflow.plans.inputs import CrmInputs

from .compare import assert_same_rows


def test_prior_sums_match_brute_force(spark):
    rnd = random.Random(11)
    day0 = dt.date(2020, 1, 1)
    # One hot key with most events, a few small ones, and a probe key with no events at all.
    events = [(rnd.choice(["hot"] * 6 + ["a", "b"]), day0 + dt.timedelta(days=rnd.randrange(800)), rnd.randrange(3))
              for _ in range(600)]
    probes = [(i, rnd.choice(["hot", "a", "b", "none"]), day0 + dt.timedelta(days=rnd.randrange(-40, 840)))
              for i in range(300)]
    ev = spark.createDataFrame(events, "key string, day date, n int").withColumn("one", F.lit(1))
    pr = spark.createDataFrame(probes, "probe_id int, key string, day date")
    got = {r["probe_id"]: (r["one"], r["n"]) for r in PIT.prior_sums(ev, pr, ["one", "n"]).collect()}
    for pid, key, day in probes:
        before = [n for k, d, n in events if k == key and d < day]
        assert got[pid] == (len(before), sum(before)), (pid, key, day)


RAW = ["crm_users", "crm_accounts", "crm_opportunity_line_items", "crm_opportunity_stage_history", "crm_activities"]
DATED = {"crm_users": "hire_date", "crm_accounts": "created_date", "crm_opportunity_line_items": "created_date",
         "crm_opportunity_stage_history": "stage_entered_date", "crm_activities": "activity_date"}


def _features(spark, data_dir, cut=None):
    """All features; with ``cut``, from what the warehouse held at the end of that day."""
    i = CrmInputs(spark, data_dir)
    opps, changes, raw = i.opportunities, i.raw("crm_opportunity_changes"), {name: i.raw(name) for name in RAW}
    if cut is not None:
        end = F.lit(cut + dt.timedelta(days=1)).cast("timestamp_ntz")
        # Later versions and rows that are dated or arrived later are gone; deals that closed later are open.
        changes = changes.where(F.col("extracted_at") < end)
        raw = {name: df.where(~F.coalesce(parse_date(DATED[name]) > F.lit(cut), F.lit(False))) for name, df in raw.items()}
        raw["crm_activities"] = raw["crm_activities"].where(F.col("_ingested_at") < end)
        late = F.col("close_date_actual") > F.lit(cut)
        opps = opps.select(*[F.when(late, F.lit(None)).otherwise(F.col(x)).alias(x) if x in ("close_date_actual", "is_won", "amount", "discount_pct")
                             else x for x in opps.columns])
    return PIT.point_in_time_features(opps, i.stage_history, deal_versions(changes), *raw.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_later_rows_do_not_change_earlier_snapshots(spark, data_root, folder):
    cut = dt.date(2021, 6, 30)
    full, known = (_features(spark, f"{data_root}/{folder}", c).where(F.col("snapshot_date") <= F.lit(cut)).drop("target_is_won").collect()
                   for c in (None, cut))
    assert len(full) > 0
    assert_same_rows(full, known)


def valid_day(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d").date() if len(text or "") == 10 else None
    except ValueError:
        return None


def test_amount_and_activities_are_those_known_on_the_day(spark, small_dir):
    i = CrmInputs(spark, small_dir)
    periods, arrived = i.versions.collect(), i.raw("crm_activities").collect()
    for r in _features(spark, small_dir).where("snapshot_date < '2020-01-01'").limit(40).collect():
        end = dt.datetime.combine(r["snapshot_date"] + dt.timedelta(days=1), dt.time())
        held = [v for v in periods if v["opportunity_id"] == r["opportunity_id"] and v["valid_from"] < end and (v["valid_to"] is None or v["valid_to"] >= end)]
        assert r["deal_value_raw"] == (held[0]["amount"] if held else None)
        ids = {a["activity_id"].strip().upper() for a in arrived if (a["opportunity_id"] or "").strip().upper() == r["opportunity_id"] and a["_ingested_at"] < end
               and (day := valid_day(a["activity_date"])) and day <= r["snapshot_date"]}
        assert r["activities_before"] == len(ids)


def test_one_row_per_deal_that_reached_negotiation(spark, small_dir):
    i = CrmInputs(spark, small_dir)
    f = _features(spark, small_dir)
    reached = PIT.snapshot_dates(i.stage_history).join(i.opportunities, "opportunity_id")
    assert f.count() == f.select("opportunity_id").distinct().count() == reached.count()
