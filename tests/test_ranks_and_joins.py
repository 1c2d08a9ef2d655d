"""Exact ranks, skew-safe lookup joins and batch cuts against brute-force Python versions."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from lumbung.operators.joins import find_hot_keys, lookup_join
from lumbung.operators.ranking import global_rank
from lumbung.operators.values import assign_batches
from lumbung.sources.tables import limit_rows


def test_global_rank_matches_sorted_positions(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, i int").repartition(7)
    ranked = global_rank(df, ["v", "i"], group=["g"], rank_col="r", rows_per_range=300).collect()
    want = {}
    for g in "abc":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({r[2]: n for n, r in enumerate(ordered, 1)})
    assert {r["i"]: r["r"] for r in ranked} == want


def test_global_rank_gives_distinct_ranks_to_ties(spark):
    df = spark.createDataFrame([(1,)] * 500 + [(2,)] * 10, "v int").repartition(4)
    ranks = [r["rank"] for r in global_rank(df, ["v"]).collect()]
    assert sorted(ranks) == list(range(1, 511))


def test_lookup_join_with_a_hot_key_equals_plain_join(spark):
    # One value holds a third of the rows; null keys are a tenth.
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        k = "hot" if i % 3 == 0 else (None if i % 10 == 1 else f"k{rnd.randint(0, 300)}")
        rows.append((i, k))
    df = spark.createDataFrame(rows, "id int, k string")
    entries = [(f"k{j}", j) for j in range(0, 300, 2)] + [("hot", -1)]
    dictionary = spark.createDataFrame(entries, "k string, v int")
    known = {k for k, _ in entries}
    hot = find_hot_keys(df, "k", 0.05)
    assert [r["k"] for r in hot.collect()] == ["hot"]
    for how in ("left", "inner"):
        salted = lookup_join(df, "k", dictionary, "k", how=how, hot=hot, salt_buckets=6)
        plain = lookup_join(df, "k", dictionary, "k", how=how)
        as_rows = lambda d: Counter((r["id"], r["k"], r["v"]) for r in d.select("id", "k", "v").collect())
        assert as_rows(salted) == as_rows(plain)
        matched = sum(1 for _, k in rows if k in known)
        assert sum(as_rows(salted).values()) == (3000 if how == "left" else matched)


def test_hot_key_rows_spread_over_reducers_and_land_the_same_way_twice(spark):
    # A third of the rows share one key, including a group of exact copies.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 50}") for i in range(1500)] + [(-1, "hot")] * 200
    df = spark.createDataFrame(rows, "id int, k string")
    dictionary = spark.createDataFrame([(f"k{j}", j) for j in range(50)] + [("hot", -1)], "k string, v int")
    hot = find_hot_keys(df, "k", 0.05)
    saved = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def placed():
            joined = lookup_join(df, "k", dictionary, "k", how="left", hot=hot, salt_buckets=6)
            return sorted(
                (r["id"], r["p"])
                for r in joined.where(F.col("k") == "hot").select("id", F.spark_partition_id().alias("p")).collect()
            )
        first = placed()
        assert len({p for i, p in first if i >= 0}) > 1
        assert len({p for i, p in first if i < 0}) == 1
        assert first == placed()
        assert len(first) == 500 + 200
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)


def test_batches_cut_sorted_keys_per_column(spark):
    keys = [("a", f"v{i:03d}") for i in range(250)] + [("b", "x"), ("b", "Y"), ("b", "é")]
    df = spark.createDataFrame(keys, "column_name string, raw_value string").repartition(5)
    got = {(r["column_name"], r["raw_value"]): (r["batch_index"], r["position"])
           for r in assign_batches(df, 100).collect()}
    want = {}
    for col in "ab":
        ordered = sorted(v for c, v in keys if c == col)
        for r, v in enumerate(ordered):
            want[(col, v)] = (r // 100 + 1, r % 100 + 1)
    assert got == want


def test_limit_rows_keeps_the_first_n_in_order(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(500)], "a int, b int")
    got = [(r["a"], r["b"], r["row_rank"]) for r in limit_rows(df, 12, ["a", F.col("b").desc()]).collect()]
    want = sorted(((i % 37, i) for i in range(500)), key=lambda t: (t[0], -t[1]))[:12]
    assert sorted(got, key=lambda t: t[2]) == [(a, b, n) for n, (a, b) in enumerate(want, 1)]
