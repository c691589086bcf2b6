"""Deal versions, month-end value, risk alerts, derived schemas and published checks
against plain versions, on small made-up rows."""

import calendar
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dealflow.operators import quality, rollups, versions
from dealflow.sources.crm import RAW_SCHEMAS, infer_schema
from dealflow.streaming.alerts import run_risk_alert_stream

from .compare import assert_same_rows

CHANGES = RAW_SCHEMAS["crm_opportunity_changes"]


def made_up_changes(rng, deals=25):
    """Versions that arrive late, twice, together or after their successor."""
    rows = []
    for deal in range(deals):
        day = dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randrange(200))
        for version in range(1, rng.randint(1, 7)):
            day += dt.timedelta(days=rng.choice([0, 1, 20, 45]))
            arrival = day + dt.timedelta(days=rng.choice([0, 0, 0, 30]))
            closed = version == 6 or rng.random() < 0.15
            row = (rng.choice([f"D{deal}", f" d{deal}"]), version, arrival, " Lead ", rng.choice([None, 10.1, 20.2, 35.35]), 1.0,
                   rng.choice(["2023-02-28", "2023-02-30", None]), rng.choice([1.0, 0.0]) if closed else None, rng.choice([0, None]) if closed else 1)
            rows += [row] * rng.choice([1, 1, 2])
            if rng.random() < 0.2:
                rows.append((*row[:2], arrival + dt.timedelta(days=rng.choice([0, 3])), *row[3:4], 99.9, *row[5:]))
    rng.shuffle(rows)
    return rows


def plain_periods(rows):
    best = {}
    low = lambda values: tuple((v is not None, v if v is not None else 0) for v in values)
    for r in rows:
        key = r[0].strip().upper(), r[1]
        if key not in best or (r[2], ) < (best[key][2], ) or r[2] == best[key][2] and low((r[0], *r[3:])) > low((best[key][0], *best[key][3:])):
            best[key] = r
    periods = []
    for (deal, version), r in best.items():
        until = min((other[2] for (d, v), other in best.items() if d == deal and v > version), default=None)
        if until is None or r[2] < until:
            expected = dt.date(2023, 2, 28) if r[6] == "2023-02-28" else None
            periods.append((deal, version, r[2], until, until is None, "Lead", r[4], r[5], expected, None if r[7] is None else int(r[7]), r[8]))
    return periods


def test_month_end_value_equals_a_look_at_every_month(spark):
    rows = made_up_changes(random.Random(4), 40)
    divisions = {f"D{i}": ["A", "B", None][i % 3] for i in range(35)}
    periods = plain_periods(rows)
    months = [dt.date(y, m, calendar.monthrange(y, m)[1]) for y in (2023, 2024) for m in range(1, 13)]
    want, before = [], {}
    for month in months:
        end = dt.datetime.combine(month + dt.timedelta(days=1), dt.time())
        state = {p[0]: p for p in periods if p[2] < end and (p[3] is None or p[3] >= end)}
        for division in ("A", "B", None):
            now = {d: p[6] or 0 for d, p in state.items() if p[10] == 1 and divisions.get(d) == division}
            old = before.get(division, {})
            gone = {d: v for d, v in old.items() if d not in now}
            won = sum(v for d, v in gone.items() if state[d][9] == 1)
            if now or old:
                want.append((month, division, len(now), sum(old.values()), sum(v for d, v in now.items() if d not in old),
                             sum(v - old[d] for d, v in now.items() if d in old), won, sum(gone.values()) - won, sum(now.values())))
            before[division] = now
    deals = spark.createDataFrame(list(divisions.items()), "opportunity_id string, division string")
    got = versions.month_end_open_value(versions.deal_versions(spark.createDataFrame(rows, CHANGES)), deals, dt.date(2024, 12, 31))
    assert_same_rows(got.collect(), [tuple(float(v) if i > 2 else v for i, v in enumerate(r)) for r in want])


@pytest.mark.parametrize("size", [1000, 7, 1])
def test_alerts_are_the_same_for_any_batches(spark, tmp_path, size):
    rng = random.Random(5)
    scores = []
    for run in range(12 if size > 1 else 5):
        at = dt.datetime(2024, 1, 1 + run // 2, 6)  # two models may score at one time
        for deal in range(6):
            if rng.random() < 0.8:
                p, version = rng.choice([0.1, 0.39, 0.4, 0.7]), rng.choice(["v9", "v10"])
                scores += [(rng.choice([f"o{deal}", f"O{deal} "]), at.date(), version, p - cut, False, "LOW", "", f"f{p}", at) for cut in rng.choice([(0,), (0, 0.05), (0, 0)])]
    expected, last = [], {}
    distinct = {}
    for r in scores:
        key = r[0].strip().upper(), r[8], int(r[2][1:])
        distinct[key] = min(distinct.get(key, (9,)), (r[3], r[2], r[7]))
    for (deal, at, _), (p, version, factors) in sorted(distinct.items()):
        if p < 0.4 and not last.get(deal, 1) < 0.4:
            expected.append((deal, at, version, p, last.get(deal), factors))
        last[deal] = p
    # Files in the order of time, cut anywhere; half of them arrive after a stop.
    root, schema = str(tmp_path), RAW_SCHEMAS["ml_predictions"]
    scores.sort(key=lambda r: r[8])
    parts = [scores[i : i + size] for i in range(0, len(scores), size)]
    for some in (parts[: len(parts) // 2], parts[len(parts) // 2 :]):
        for part in some:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{root}/scores")
        if some:
            got = run_risk_alert_stream(spark, f"{root}/scores", f"{root}/state", max_files_per_trigger=1)
    assert_same_rows(got.collect(), expected)


def test_one_value_decides_a_derived_type(spark, tmp_path):
    header = ["Whole", "big", "num", "flag", "day", "late_day", "time", "mixed", "none", "text"]
    line = ["1", "9223372036854775807", "1.5", "true", "2024-02-29", "2024-02-28", "2024-02-29 10:00:00", "2024-02-29", "", '"a, ""b""\nc"']
    last = ["-7", "9223372036854775808", "-2e3", "FALSE", "", "2023-02-30", "2024-02-29 23:59:59.5", "2024-02-29 10:00:00", '""', " 5"]
    (tmp_path / "made_up.csv").write_text("\n".join(",".join(r) for r in [header, *[line] * 300, last]) + "\n")
    got = infer_schema(spark, str(tmp_path), ["made_up"]).collect()
    assert [tuple(r) for r in got] == [("made_up", name.lower(), i, kind) for i, (name, kind) in enumerate(zip(
        header, ["bigint", "double", "double", "boolean", "date", "string", "timestamp", "string", "string", "string"], strict=True), 1)]


def test_foreign_keys_of_a_table_are_checked_together(spark):
    tables = {"child": spark.createDataFrame([("a", 1, None), ("x", 2, None), ("x", 1, None), (None, 9, None)], "p string, q int, r string"),
              "one": spark.createDataFrame([("a",), (None,)], "k string"), "two": spark.createDataFrame([(1,), (1,)], "k int")}
    got = quality.check_foreign_keys(tables, "child", {"p": ("one", "k"), "q": ("two", "k"), "r": ("one", "k")}).collect()
    assert sorted(tuple(r) for r in got) == [("child", c, "relationships", n) for c, n in (("p", 2), ("q", 2), ("r", 0))]
    assert len(quality.PUBLISHED_SUITE) + sum(map(len, quality.FOREIGN_KEYS.values())) == 57


def test_agent_division_rates(spark):
    deals = spark.createDataFrame([("u", "A", 1), ("u", "A", 0), ("u", None, 1), ("u", "B", None), (None, "A", 0), ("z", "A", 1)],
                                  "owner_user_id string, division string, is_won int")
    users = spark.createDataFrame([("u", "A"), ("v", "B")], "user_id string, division string")
    got = rollups.agent_division_rates(deals, users).orderBy(F.col("agent_id").asc_nulls_last(), "division").collect()
    assert [tuple(r) for r in got] == [("u", None, 1, 1, 1.0, 0), ("u", "A", 2, 1, 0.5, 1), ("z", "A", 1, 1, 1.0, 0), (None, "A", 1, 0, 0.0, 0)]
