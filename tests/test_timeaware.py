"""As-of folds, point-in-time features and graph components against
brute-force Python versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from paysift.operators.graph import connected_components
from paysift.operators.timewindows import max_rows_within

BASE = dt.datetime(2024, 10, 1)


def _random_events(seed, n, keys, spread_hours):
    rnd = random.Random(seed)
    return [(rnd.choice(keys), BASE + dt.timedelta(minutes=rnd.randint(0, spread_hours * 60)),
             rnd.choice([None, 1.5, 2.0, -3.25, 10.0])) for _ in range(n)]


def test_burst_counts_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["s1", "s2", "s3"]), BASE + dt.timedelta(seconds=rnd.randint(0, 6 * 3600)))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "src_account_id string, timestamp timestamp_ntz")
    got = {r[0]: (r[1], r[2]) for r in max_rows_within(df, "src_account_id", "timestamp").collect()}
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key)
        counts = [(sum(1 for u in times if t <= u < t + dt.timedelta(hours=1)), t) for t in times]
        best = max(c for c, _ in counts)
        assert got[key] == (best, min(t for c, t in counts if c == best))


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(9)
    vertices = [f"ACC{i:03d}" for i in range(120)]
    edges = [(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(90)]
    edges += [(f"P{i:03d}", f"P{i + 1:03d}") for i in range(40)]  # a long path
    edges += [("S", "S")]  # a self-payment is a vertex of its own
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["vertex"]: (r["component"], r["component_size"]) for r in connected_components(df, "a", "b").collect()}
    assert got == _union_find(edges)
