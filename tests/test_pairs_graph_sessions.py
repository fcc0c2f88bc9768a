"""Pair supports, connected components, gap sessions and running totals against brute force."""

import datetime as dt
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from vitrine.operators.graph import connected_components
from vitrine.operators.ranking import running_totals
from vitrine.operators.sessions import number_sessions


def _brute_pairs(rows, min_support):
    baskets = {}
    for b, i in rows:
        baskets.setdefault(b, set()).add(i)
    counts = Counter()
    for items in baskets.values():
        for a, c in itertools.combinations(sorted(items), 2):
            counts[(a, c)] += 1
    return {k: v for k, v in counts.items() if v >= min_support}


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def _components(spark, edges):
    df = spark.createDataFrame(edges, "a string, b string")
    return {r.node: r.component for r in connected_components(df, "a", "b").collect()}


def test_components_of_a_long_chain(spark):
    # A chain longer than any fixed number of label-propagation rounds,
    # with labels shuffled so the least node sits in the middle.
    rng = random.Random(3)
    names = [f"n{k:04d}" for k in range(300)]
    rng.shuffle(names)
    edges = list(zip(names, names[1:]))
    assert _components(spark, edges) == _brute_components(edges)


def test_components_of_random_graphs(spark):
    rng = random.Random(11)
    nodes = [f"v{k:03d}" for k in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges = [(a, b) for a, b in edges if a != b] + [("v000", "v001"), ("v001", "v000")]
    assert _components(spark, edges) == _brute_components(edges)


def _brute_sessions(rows, gap):
    out = {}
    groups = {}
    for g, at, tie in rows:
        groups.setdefault(g, []).append((at, tie))
    for g, evs in groups.items():
        evs.sort()
        session, prev = 0, None
        for at, tie in evs:
            if prev is None or at - prev > gap:
                session += 1
            out[(g, tie)] = session
            prev = at
    return out


def test_sessions_split_over_many_tasks(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 3, 1, 8, 0)
    gap = dt.timedelta(minutes=30)
    rows = []
    for k in range(400):
        # One hot group holding most rows; gaps of exactly 30 minutes stay in the session.
        g = "hot" if k % 5 else f"g{k % 3}"
        step = rng.choice([0, 5, 29, 30, 31, 90])
        rows.append((g, base + dt.timedelta(minutes=k * 7 + step), f"t{k:04d}"))
    rows.append(("hot", rows[1][1], "t9999"))  # same time as another ticket: ordered by ticket
    df = spark.createDataFrame(rows, "g string, at timestamp_ntz, tie string")
    got = number_sessions(df, ["g"], "at", "tie", gap, partitions=16).collect()
    assert {(r.g, r.tie): r.session_no for r in got} == _brute_sessions(rows, gap)


def test_sessions_null_group_key_is_its_own_group(spark):
    base = dt.datetime(2024, 3, 1, 8, 0)
    rows = [(None, base, "a"), (None, base + dt.timedelta(hours=2), "b"), ("x", base, "c")]
    df = spark.createDataFrame(rows, "g string, at timestamp_ntz, tie string")
    got = number_sessions(df, ["g"], "at", "tie", dt.timedelta(minutes=30), partitions=4)
    assert sorted((r.g or "", r.tie, r.session_no) for r in got.collect()) == [
        ("", "a", 1), ("", "b", 2), ("x", "c", 1)]
    assert got.where(F.col("session_no").isNull()).count() == 0


def test_running_totals_over_many_partitions(spark):
    rng = random.Random(9)
    # Repeated values, negatives and zeros; the id breaks ties.
    rows = [(f"r{k:03d}", rng.choice([-5, 0, 1, 1, 2, 3, 10, 10, 50])) for k in range(300)]
    df = spark.createDataFrame(rows, "id string, v long").withColumn("one", F.lit(1))
    got = running_totals(df, [F.col("v").desc(), F.col("id").asc()], ["v", "one"], partitions=7).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    want, acc = {}, 0
    for pos, (key, v) in enumerate(order, start=1):
        acc += v
        want[key] = (acc, pos)
    assert {r.id: (r.running_v, r.running_one) for r in got} == want


def test_count_smaller_within_groups(spark):
    from vitrine.operators.ranking import count_smaller, count_smaller_within

    rng = random.Random(4)
    rows = [(rng.choice("abc"), rng.choice([None, 1, 2, 2, 3, 7, 7, 7, 9])) for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r.g, r.v): (r.smaller, r.rows, r.total) for r in count_smaller_within(df, "g", "v", 5).collect()}
    want = {}
    for g, v in rows:
        if v is None:
            continue
        values = [x for h, x in rows if h == g and x is not None]
        want[(g, v)] = (sum(1 for x in values if x < v), values.count(v), len(values))
    assert got == want
    flat = {r.v: (r.smaller, r.rows) for r in count_smaller(df, "v", 3).collect()}
    values = [v for _, v in rows if v is not None]
    assert flat == {v: (sum(1 for x in values if x < v), values.count(v)) for v in set(values)}
