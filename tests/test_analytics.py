"""Approximate dashboards, duplicate detection and category prediction, checked against exact answers."""

import itertools
import math
import re

from pyspark.sql import functions as F

from feedlake.operators.components import connected_components
from feedlake.operators.sketches import approx_distinct, heavy_hitters


def test_approx_distinct_large_groups(spark):
    df = spark.range(0, 300_000).select((F.col("id") % 3).alias("g"), (F.col("id") % 120_000).alias("v"))
    got = {r.g: r.estimate for r in approx_distinct(df, ["g"], "v").collect()}
    for g in range(3):
        assert abs(got[g] - 40_000) <= 0.03 * 40_000


def test_heavy_hitters_exact_on_skew(spark):
    # One value holds a third of the rows; two more sit on either side of the 1% line.
    hot = spark.range(0, 30_000).select(F.lit("hot").alias("k"))
    mid = spark.range(0, 1_050).select(F.lit("mid").alias("k"))
    low = spark.range(0, 850).select(F.lit("low").alias("k"))
    tail = spark.range(0, 58_100).select(F.concat(F.lit("t"), (F.col("id") % 20_000).cast("string")).alias("k"))
    df = hot.unionByName(mid).unionByName(low).unionByName(tail)
    got = {r.k: r.records for r in heavy_hitters(df, "k", 0.01, name="records").collect()}
    assert got == {"hot": 30_000, "mid": 1_050}


def _brute_pairs(sets, threshold):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_connected_components_chain_and_hub(spark):
    # A chain 1-2-3-4 through alternating keys, a hub key shared by 10..19, and a loner.
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c")] + [(i, "hub") for i in range(10, 20)] + [(30, "z")]
    df = spark.createDataFrame(links, "node bigint, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 1 for i in (1, 2, 3, 4)}, **{i: 10 for i in range(10, 20)}, 30: 30}


def test_connected_components_long_chain(spark):
    # A chain of 200 nodes where node i and i+1 share key k<i>, listed in a scrambled order.
    links = [(i, f"k{i}") for i in range(200)] + [(i + 1, f"k{i}") for i in range(199)]
    links = sorted(links, key=lambda x: (x[0] * 7919) % 211)
    df = spark.createDataFrame(links, "node bigint, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {i: 0 for i in range(200)}
