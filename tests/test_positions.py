"""Gap-free numbering, positional access and seeded draws do not depend on how data is split."""

import random
from bisect import bisect_left
from collections import Counter

from pyspark.sql import functions as F

from feedlake.operators import order_statistics
from feedlake.operators.numbering import number_rows
from feedlake.operators.order_statistics import even_limits, key_at
from feedlake.plans.source_rows import draw_position, popular_draws, posting_draws, row_at
from feedlake.schema import SOURCE_SCHEMA


def test_numbering_is_gap_free_and_split_independent(spark):
    df = spark.range(0, 5_000).select((F.col("id") % 7).alias("a"), F.col("id").alias("b"))
    expected = sorted(((r.a, r.b) for r in df.collect()))
    for parts in (1, 3, 13):
        got = number_rows(df.repartition(parts), [F.col("a"), F.col("b")], num_ranges=parts + 2).collect()
        seqs = sorted(r.seq for r in got)
        assert seqs == list(range(1, 5_001))
        assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.seq)] == expected


def test_numbering_skewed_order_key(spark):
    # A third of the rows share one order value; the tie-breaker must still split them.
    hot = spark.range(0, 3_000).select(F.lit(5).alias("t"), F.col("id").alias("k"))
    rest = spark.range(3_000, 9_000).select((F.col("id") % 100).alias("t"), F.col("id").alias("k"))
    got = number_rows(hot.unionByName(rest), [F.col("t"), F.col("k")], num_ranges=8).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, 9_001))
    assert [(r.t, r.k) for r in got] == sorted((r.t, r.k) for r in got)


def test_numbering_plan_has_no_single_partition_window_over_data(spark):
    df = spark.range(0, 1_000).select(F.col("id").alias("a"))
    plan = number_rows(df, [F.col("a")])._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan.lower() or "checkpoint" in plan.lower() or "Scan ExistingRDD" in plan


def test_row_at(spark, sf001):
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(f"{sf001}/pin_rows.parquet")
    ordered = sorted(map(tuple, rows.collect()), key=lambda r: r[rows.columns.index("index")])
    for place in (0, 37, len(ordered) - 1, len(ordered), len(ordered) + 5):
        assert list(map(tuple, row_at(rows, place).collect())) == ordered[place : place + 1]


def test_key_at_any_place(spark, monkeypatch):
    """Keys of both signs at the ends of the range, one of them repeated, and no key."""
    rng = random.Random(1)
    keys = [-(2**63), 2**63 - 1, 0, *[7] * 300, *(rng.randrange(10**6) for _ in range(1500)), *(rng.randrange(-(2**60), 2**60) for _ in range(200))]
    rows = spark.createDataFrame([(k,) for k in [*keys, None]], "key bigint").repartition(3).cache()
    monkeypatch.setattr(order_statistics, "FEW", 100)
    keys.sort()
    for place in (0, 1, 150, len(keys) // 2, len(keys) - 1):
        assert key_at(rows, "key", place) == keys[place]
    assert key_at(rows, "key", len(keys)) is None and key_at(rows.limit(0), "key", 0) is None


def test_row_is_found_without_sorting_the_table(spark, sf001):
    plan = row_at(spark.read.schema(SOURCE_SCHEMA).parquet(f"{sf001}/pin_rows.parquet"), 37)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(index" in plan and "Sort" not in plan and "Exchange" not in plan


def test_limits_of_even_ranges():
    """Nine of ten keys lie in a hundredth of the range, and one key has a tenth of all rows."""
    rng = random.Random(2)
    keys = sorted([rng.randrange(10**7) for _ in range(9000)] + [rng.randrange(10**9) for _ in range(1000)] + [5 * 10**8] * 1000)
    count = lambda low, high, width: Counter((k - low) // width for k in keys if low <= k <= high)
    limits = even_limits(count, keys[0], keys[-1], 8)
    sizes = [bisect_left(keys, b) - bisect_left(keys, a) for a, b in zip([keys[0], *limits], [*limits, keys[-1] + 1])]
    assert len(sizes) == 8 and sum(sizes) == len(keys) and max(sizes) < 2 * len(keys) / 8


def test_popular_rows_are_drawn_more_often(spark):
    weights = {1: 1, 5: 600, 6: 0, 9: 300, 12: 99}
    rows = spark.createDataFrame([(i, *[None] * 10) for i in weights], SOURCE_SCHEMA)
    reads = spark.createDataFrame([(i,) for i, n in weights.items() for _ in range(n)] + [(77,), (None,)], "index bigint")
    drawn = popular_draws(rows, reads.repartition(4), draws=10_000)
    found = Counter(r["index"] for r in drawn.collect())
    assert found.total() == 10_000 and found[6] == 0
    assert all(abs(found[i] / 10_000 - n / 1000) < 0.02 for i, n in weights.items())
    assert popular_draws(rows, reads.repartition(2), draws=50).exceptAll(drawn.where("draw < 50")).isEmpty()
    assert popular_draws(rows, reads.limit(0)).count() == 0


def test_draw_positions_match_the_hash_rule(spark, sf001):
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(f"{sf001}/pin_rows.parquet")
    got = {r.draw: r.position for r in posting_draws(rows, seed=100, draws=2_000, positions=11_001).collect()}
    n = rows.count()
    expected = {d: draw_position(100, d, 11_001) for d in range(2_000) if draw_position(100, d, 11_001) < n}
    assert got == expected


def test_draws_hit_rows_in_index_order(spark, sf001):
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(f"{sf001}/pin_rows.parquet")
    ordered = [r["index"] for r in rows.orderBy("index").collect()]
    for r in posting_draws(rows.repartition(5), draws=500, positions=len(ordered) + 50).collect():
        assert r["index"] == ordered[r.position]
