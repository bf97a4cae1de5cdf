"""Mixes the sources of a corpus to target weights.

Each source gets a target amount of words. Where that is more than the source has, every document is taken a
whole number of times; the rest is a Pareto sample. Documents are ranked by the odds of a random number divided
by the odds of their inclusion, and the first ones are taken until the words reach the target. So the sample has a
fixed size, and documents keep unequal chances.

The ranking needs no global sort. A histogram of ranks finds the range in which a source's target is reached, and
only documents in this range, a small part of a source, are sorted. The outcome is one row for each source; unless
there are very many sources, it is sent to all tasks, and the documents themselves aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import ensure_checkpoint_dir

#: Most sources whose figures are sent to all tasks. With more of them, documents are shuffled by source.
FEW_SOURCES = 100_000

#: Ranges into which a source's ranks are divided.
RANGES = 4096


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Per ``source``: its ``source_size`` and ``target``.

    Sources in order of code point, null last, get ``weights`` in turn and share the total size by them. A target
    stops at ``most`` times the source's size; what is left over goes to the others, again by weight. The input and
    the windows here have one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place - 1) % len(weights) + 1)
    weighted = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources fill up in order of cap by weight. The level is the first at which the next source doesn't.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = weighted.withColumn("level", (total - filled) / waiting)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.first(open_level, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, preference: Column | None = None, seed: int = 0
) -> DataFrame:
    """``documents`` with ``source_size``, ``target``, ``copies`` and ``taken`` (``copies`` times ``size``).

    The input needs ``doc_id``, ``source`` and ``size``, a number of words of 0 or more. ``source_targets`` says
    what a source gets; its taken words differ from that by no more than about half of one document. No document is
    taken more than ``most`` times, rounded up. ``preference`` multiplies a document's odds of inclusion. The random
    numbers come from ``doc_id`` and ``seed``, so reruns agree and rows that share an id are taken alike. Columns
    named like the new ones are replaced.
    """
    random = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = random / (1 - random) / (F.lit(1.0) if preference is None else preference)
    sizes = documents.select("source", F.col("size").cast("long").alias("size"), odds.alias("odds"))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = source_targets(sizes, weights, most).withColumn("whole", whole)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    share = F.try_divide(rest, F.col("source_size"))
    # The odds of inclusion are those of the share of the source that is still to be taken.
    targets = targets.withColumns({"rest": rest, "included": F.when(share > 0, share / (1 - share))})

    key = targets.withColumnRenamed("source", "of")
    rank = F.col("odds") / F.col("included")
    ranked = sizes.join(key, F.col("source").eqNullSafe(F.col("of"))).where("included is not null")
    ranked = ranked.select("of", "rest", "size", _position(rank).alias("position")).withColumn("range", _range("position"))
    ranges = ranked.groupBy("of", "rest", "range").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("of").orderBy("range"))
    reached = ranges.withColumn("before", upto - F.col("words")).where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    edge = reached.select(F.col("of").alias("edge_of"), F.col("range").alias("edge"), "before")

    inside = ranked.join(edge, F.col("of").eqNullSafe(F.col("edge_of")) & (F.col("range") == F.col("edge")))
    words = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("position"))
    cuts = inside.select("of", "edge", "position", F.abs(words - F.col("rest")).alias("off"), (F.col("rest") - F.col("before")).alias("short"))
    best = cuts.groupBy("of", "edge").agg(F.min(F.struct("off", "position")).alias("best"), F.first("short").alias("short"))
    # Position -1: the range's documents all stay out, which comes nearer to the target than taking the first.
    cut = F.when(F.col("best.off") < F.col("short"), F.col("best.position")).otherwise(F.lit(-1.0))
    best = best.select(F.col("of").alias("cut_of"), "edge", cut.alias("cut"))
    kept = [c for c in documents.columns if c not in ("source_size", "target", "copies", "taken")]
    # A name that no column of the documents has.
    name = "recipe" + "_" * max(map(len, kept))
    ensure_checkpoint_dir(documents.sparkSession)
    recipe = key.join(best, F.col("of").eqNullSafe(F.col("cut_of")), "left").select(
        F.struct("of", "source_size", "target", "whole", "included", "edge", "cut").alias(name)
    ).checkpoint()
    if recipe.count() <= FEW_SOURCES:
        recipe = F.broadcast(recipe)

    of = lambda figure: F.col(f"{name}.{figure}")
    position = _position(odds / of("included"))
    chosen = (_range(position) < of("edge")) | ((_range(position) == of("edge")) & (position <= of("cut")))
    copies = (of("whole") + F.coalesce(chosen, F.lit(False)).cast("long")).cast("long")
    return documents.join(recipe, documents["source"].eqNullSafe(of("of"))).select(
        *kept, of("source_size"), of("target"), copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def _position(rank: Column) -> Column:
    """A rank between 0 and infinity as a number between 0 and 1, in the same order."""
    return rank / (1 + rank)


def _range(position: Column | str) -> Column:
    return F.floor((F.col(position) if isinstance(position, str) else position) * RANGES)
