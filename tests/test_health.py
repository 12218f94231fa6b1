"""Health analytics: connection replay, counter rates, histograms, quantiles, gaps."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from tickflow.operators import connections as CN
from tickflow.operators import flushes as FL
from tickflow.operators.sequence import scan

UTC = timezone.utc
T0 = datetime(2024, 1, 1, tzinfo=UTC)
NAIVE_T0 = T0.replace(tzinfo=None)
SAMPLES = "metric string, job string, service string, instance string, le string, ts timestamp, value double"


def _events(spark, names, source="feed-1"):
    rows = [(source, T0 + timedelta(seconds=i), i + 1, e, None) for i, e in enumerate(names)]
    return spark.createDataFrame(rows, "source string, ts timestamp, seq long, event string, detail string")


def test_connection_replay(spark):
    events = _events(spark, ["open", "close", "open", "error", "close", "open"])
    rows = CN.connection_state(events.unionByName(events)).orderBy("seq").collect()
    assert [r.connected for r in rows] == [1, 0, 1, 1, 0, 1]
    assert [r.reconnects for r in rows] == [0, 0, 1, 1, 1, 2]
    health = CN.connection_health(CN.connection_state(events)).collect()[0]
    assert (health.status, health.reconnects, health.level) == ("UP", 2, "yellow")


def test_connection_state_starts_down_and_ignores_other_events(spark):
    rows = CN.connection_state(_events(spark, ["error", "ping", "OPEN", "open"])).orderBy("seq").collect()
    assert [r.connected for r in rows] == [0, 0, 0, 1]
    assert [r.reconnects for r in rows] == [0, 0, 0, 0]


def test_connection_uptime(spark):
    events = _events(spark, ["open", "error", "close", "open"])
    until = T0 + timedelta(seconds=100)
    r = CN.connection_uptime(events, until).collect()[0]
    assert r.sessions == 2
    assert r.connected_s == 2.0 + (100 - 3)
    late = CN.connection_uptime(events, T0).collect()[0]
    assert late.connected_s == 2.0


def _sample_rows(metric, instance, start_s, values, le=None, step_s=5):
    return [
        (metric, "job", "svc", instance, le, T0 + timedelta(seconds=start_s + i * step_s), float(v))
        for i, v in enumerate(values)
    ]


DURATIONS = [0.001] * 10 + [0.004] * 30 + [0.008] * 40 + [0.02] * 10 + [0.04] * 8 + [3.0] * 2


def test_latency_histogram(spark):
    df = spark.createDataFrame([("s", d) for d in DURATIONS], "sink string, duration_s double")
    got = {r["le"]: r["count"] for r in FL.latency_histogram(df).collect()}
    assert got == {
        "0.001": 10, "0.005": 40, "0.01": 80, "0.025": 90, "0.05": 98, "0.1": 98,
        "0.25": 98, "0.5": 98, "1": 98, "2.5": 98, "+Inf": 100,
    }
    r = FL.latency_histogram(df).collect()[0]
    assert math.isclose(r.sum_s, 6.97) and r.total == 100


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(3)
    values = {s: [round(rng.expovariate(50), 4) for _ in range(rng.randint(1, 300))] for s in "abc"}
    values["c"] += [0.0, -1.0, 5.0, 5.0]
    rows = [(s, v) for s, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "sink string, d double")
    got = {(r.sink, r.quantile): (r.value, r.n) for r in FL.exact_quantiles(df, "sink", "d").collect()}
    for s, vs in values.items():
        ordered = sorted(vs)
        for q in FL.QUANTILES:
            k = math.ceil(round(q * len(vs), 9))
            assert got[(s, q)] == (ordered[k - 1], len(vs))


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(5)
    vs = [rng.random() for _ in range(2000)]
    df = spark.createDataFrame([("s", v) for v in vs], "sink string, d double")
    for r in FL.approx_quantiles(df, "sink", "d").collect():
        rank = sum(1 for v in vs if v <= r.value)
        assert abs(rank - r.quantile * len(vs)) <= 0.01 * len(vs) + 1
        assert r.n == len(vs)


def test_scan_matches_brute_force_with_many_chunks(spark):
    from pyspark.sql import functions as F

    rng = random.Random(11)
    rows = [(rng.choice(["x", "y", None]), i, rng.choice([None, 1, 2, 3, -4])) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    out = scan(df, ["k"], ["t"], F.floor(F.col("t") / 13), [("p", "prev", "v"), ("s", "sum", "v"), ("l", "last", "v")])
    got = {(r.k, r.t): (r.p, r.s, r.l) for r in out.collect()}
    for key in ["x", "y", None]:
        prev, total, last = None, 0, None
        for k, t, v in rows:
            if k != key:
                continue
            total += v or 0
            last = v if v is not None else last
            assert got[(k, t)] == (prev, total, last)
            prev = v


def test_read_samples_attaches_labels(spark, data_dir):
    from tickflow.sources.tables import read_samples

    root = str(data_dir / "sf0.001")
    rows = read_samples(spark, root).select("instance", "le", "labels").collect()
    assert rows and all(r.labels["instance"] == r.instance for r in rows)
    assert all(("le" in r.labels) == (r.le is not None) for r in rows)
    instance = rows[0].instance
    tagged = read_samples(spark, root, {instance: {"region": "eu", "job": "other"}})
    tagged = tagged.select("instance", "job", "labels").collect()
    assert all((r.labels.get("region") == "eu") == (r.instance == instance) for r in tagged)
    assert all(r.labels["job"] == r.job for r in tagged)
