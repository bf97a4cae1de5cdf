"""Approximate aggregates for very large feeds: distinct counts, quantiles and heavy hitters.

Each one aggregates map-side into a small sketch per task, so the shuffle carries
sketches rather than rows or distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers (about 0.8% standard error); small counts are kept exactly.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, group: list[str], value: str, name: str = "estimate") -> DataFrame:
    """Per group, an HLL estimate of distinct ``value``. The sketch keeps the first hundreds of values of a
    group themselves, so small counts are exact."""
    return df.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).alias(name))


def approx_quantiles(df: DataFrame, group: list[str], value: str, quantiles: list[float], names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: n (exact count of non-NULL ``value``) and approximate quantiles (rank error about n/accuracy)."""
    q = F.percentile_approx(value, quantiles, accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*group, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def heavy_hitters(df: DataFrame, value: str, share: float, name: str = "records") -> DataFrame:
    """Every ``value`` holding at least ``share`` of the rows, with its count.

    A frequent-items sketch (at most about 1/support candidates) finds a superset of the
    heavy values in one pass; the candidates, whose number is bounded by the sketch, are
    then broadcast and counted exactly in a second pass.
    """
    support = share * 0.9
    candidates_row = df.stat.freqItems([value], support)
    candidates = candidates_row.select(F.explode(F.col(f"{value}_freqItems")).alias(value)).distinct()
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = df.join(F.broadcast(candidates), value, "left_semi").groupBy(value).agg(F.count(F.lit(1)).alias(name))
    ranked = counts.crossJoin(F.broadcast(total))
    return ranked.where(F.col(name) >= F.lit(share) * F.col("_total")).select(value, name)
