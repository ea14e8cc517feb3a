"""Reference ranges, linked ids, the dashboard and the incremental training table against
plain computations. Patients, ids and records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vitalflow.operators import reference_ranges as RR
from vitalflow.operators.linkage import link_ids
from vitalflow.plans import cohort as P
from vitalflow.session import new_work_dir
from vitalflow.sources.tables import read_table
from vitalflow.streaming import dashboard, training_state
from vitalflow.streaming.tables import current_table


def test_ranges_lie_at_their_shares_and_come_from_summaries_of_any_span(spark, medium_dir):
    patients, conditions, observations = (read_table(spark, medium_dir, t) for t in ("patients", "conditions", "observations"))
    readings = RR.healthy_readings(patients, conditions, observations).persist()
    monthly = RR.monthly_summaries(readings).persist()
    for first, last in ((None, None), (dt.date(2015, 3, 1), dt.date(2019, 8, 1))):
        values = defaultdict(list)
        for r in readings.collect():
            if first is None or first <= r["month"] <= last:
                values[r["feature_name"], r["gender"], r["age_group"]].append(r["value"])
        ranges = RR.reference_ranges(monthly, first, last).collect()
        assert {(r["feature_name"], r["gender"], r["age_group"]): r["readings"] for r in ranges} == {k: len(v) for k, v in values.items()}
        for r in ranges:
            group = values[r["feature_name"], r["gender"], r["age_group"]]
            for name, share in RR.SHARES.items():
                assert sum(v < r[name] for v in group) <= (share + 0.005) * len(group)
                assert sum(v <= r[name] for v in group) >= (share - 0.005) * len(group)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_links_match_comparing_all_ids(spark, most):
    rng = random.Random(most)
    known = ["".join(rng.choices("0123456789abcdef-", k=rng.choice([3, 12, 13]))) for _ in range(60)]
    known += [known[0] + "0", known[0] + "1"]  # equally near to what lies between
    asked = {k.upper() for k in known} | {" " + known[3] + "\t", "", "x", "nothing like it", known[0] + "2"}
    for k in known:
        for _ in range(4):
            text = list(k)
            for _ in range(rng.randint(1, most + 1)):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randint(0, 1)] = rng.choice(["", "z", "7"])
            asked.add("".join(text))
    want = {}
    for a in asked:
        near = sorted((_distance(a.strip().lower(), k), k) for k in set(known))
        alone = near[0][0] <= most and near[0][0] < near[1][0]
        want[a] = (near[0][1], near[0][0]) if alone else (None, None)
    ids = spark.createDataFrame([(a,) for a in asked], "source_id string")
    got = {r["source_id"]: (r["Id"], r["distance"]) for r in link_ids(ids, spark.createDataFrame([(k,) for k in set(known)], "Id string"), most).collect()}
    assert got == want


SCORED = "timestamp timestamp, age_group string, gender int, glucose double, hemoglobin double, leukocytes double, creatinine double, prediction int"


def test_dashboard_is_right_after_every_batch(spark):
    rng, root = random.Random(4), new_work_dir(spark, "dashboard-test")
    start = dt.datetime(2024, 1, 1)
    rows = [(rng.choice([None, start + dt.timedelta(hours=rng.randrange(200))]), rng.choice([None, "0-17", "80+"]), rng.choice([None, 0, 1]),
             rng.choice([None, 90.0, 120.5]), 14.0, None, rng.random(), rng.randint(0, 1)) for _ in range(200)]
    seen = []
    for part in range(4):
        seen += rows[part::4]
        spark.createDataFrame(rows[part::4], SCORED).coalesce(1).write.mode("append").parquet(f"{root}/records")
        stream = spark.readStream.schema(SCORED).parquet(f"{root}/records")
        dashboard.live_dashboard_stream(stream, f"{root}/figures", {"availableNow": True}).awaitTermination()
        rounded = [F.round(c, 9).alias(c) if kind == "double" else c for c, kind in dashboard.live_dashboard(spark, f"{root}/figures").dtypes]
        want = dashboard.dashboard_figures(spark.createDataFrame(seen, SCORED)).select(rounded).collect()
        assert Counter(dashboard.live_dashboard(spark, f"{root}/figures").select(rounded).collect()) == Counter(want)


def test_training_table_from_new_files_alone(spark, small_dir):
    patients, conditions, observations = (read_table(spark, small_dir, t) for t in ("patients", "conditions", "observations"))
    root, total = new_work_dir(spark, "training-state-test"), observations.count()
    parts = [observations.where(F.pmod("obs_seq", F.lit(3)) == n) for n in range(3)]
    read = []
    for part in parts:
        part.write.mode("append").parquet(f"{root}/inbox")
        read.append(training_state.add_new_observations(spark, f"{root}/inbox", f"{root}/state"))
    assert read == [p.count() for p in parts] and sum(read) == total
    assert training_state.add_new_observations(spark, f"{root}/inbox", f"{root}/state") == 0
    got = training_state.current_training_table(patients, conditions, f"{root}/state", dt.date(2024, 2, 1))
    assert Counter(got.collect()) == Counter(P.prepare_training_table_job(spark, small_dir).collect())
    assert current_table(spark, f"{root}/state", "PATIENT string, observation_rows long").agg(F.sum("observation_rows")).first()[0] == total
