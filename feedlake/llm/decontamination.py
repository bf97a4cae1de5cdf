"""Finds passages of benchmark items in a corpus, by a Wu-Manber search for many patterns at once.

Patterns are runs of words. The search looks at the last two words of a possible match. A shift table says
how far these two words are from the end of any pattern, so the search jumps over texts that share nothing
with a benchmark, nearly a whole pattern at a time. Where the shift is zero, the patterns with this ending are
looked up by their beginning as well, and the few that remain are compared word by word.

Patterns reach the tasks in passes of bounded size. Every pass reads all texts and adds what it finds,
so a benchmark of any size is searched for whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.words import plain_words
from feedlake.session import ensure_checkpoint_dir

_FOUND = "struct<n_words: bigint, spans: array<bigint>, items: array<bigint>>"


class PatternSet:
    """Shift tables and buckets for runs of words, one set of tables for each length of run."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[int]]):
        self.items = patterns
        self.tables = {}
        for length in {len(p) for p in patterns}:
            block = min(2, length)
            shifts: dict[tuple[bytes, ...], int] = {}
            buckets = defaultdict(lambda: defaultdict(list))
            for pattern in (p for p in patterns if len(p) == length):
                for end in range(block, length + 1):
                    ending = pattern[end - block : end]
                    shifts[ending] = min(length - end, shifts.get(ending, length))
                buckets[pattern[-block:]][pattern[:block]].append(pattern)
            self.tables[length] = block, shifts, {ending: dict(b) for ending, b in buckets.items()}

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, set[int]]]:
        """Start, end and items of every occurrence."""
        for length, (block, shifts, buckets) in self.tables.items():
            end, jump = length, length - block + 1
            while end <= len(words):
                ending = tuple(words[end - block : end])
                shift = shifts.get(ending, jump)
                if shift:
                    end += shift
                    continue
                start = end - length
                for pattern in buckets[ending].get(tuple(words[start : start + block]), ()):
                    if pattern == tuple(words[start:end]):
                        yield start, end, self.items[pattern]
                end += 1


def patterns_of(items: DataFrame, length: int) -> Iterator[tuple[tuple[bytes, ...], int | None]]:
    """Every run of ``length`` words of every item, with the item's id. An item with fewer words is one run.
    Items come to the driver a partition at a time."""
    for row in items.select("item_id", "text").toLocalIterator():
        words = plain_words(row.text)
        for k in range(max(len(words) - length, 0) + 1 if words else 0):
            yield tuple(words[k : k + length]), row.item_id


def find_benchmarks(documents: DataFrame, benchmark: DataFrame, length: int = 10, patterns_per_pass: int = 200_000) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` (words inside any occurrence of a benchmark window) and ``items``
    (ids of the items found, in ascending order).

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case; nulls have none. A
    window is ``length`` consecutive words of an item, or the whole of a shorter item. Items without words find
    nothing; items without an id count for ``n_hit`` only. Columns named like the new ones are replaced.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    result = documents.withColumn("items", F.lit(None).cast(_FOUND))
    patterns = patterns_of(benchmark, length)
    first = True
    while (some := list(islice(patterns, patterns_per_pass))) or first:
        if not first:
            result = result.checkpoint()
        first = False
        merged: dict[tuple[bytes, ...], set[int]] = defaultdict(set)
        for pattern, item in some:
            merged[pattern] |= {item} - {None}
        result = result.withColumn("items", _search(F.col("text"), F.col("items"), spark.sparkContext.broadcast(PatternSet(dict(merged)))))
    spans = F.col("items.spans")
    # Taking each edge less the total so far adds up the lengths of the stretches.
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda total, edge: edge - total)
    return result.withColumns({"n_words": F.col("items.n_words"), "n_hit": hit, "items": F.col("items.items")})


def _search(text: Column, before: Column, patterns) -> Column:
    """What ``before`` holds and what this pass finds. Spans are the ends of disjoint stretches of hit words:
    start, end, start, end, ..."""

    def of_batch(texts: pd.Series, found: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([search(*row) for row in zip(texts, found["spans"], found["items"], strict=True)], columns=["n_words", "spans", "items"])

    def search(text: str | None, spans, items) -> tuple[int, list[int], list[int]]:
        words = plain_words(text)
        known = [] if spans is None else list(spans)
        stretches = list(zip(known[::2], known[1::2], strict=True))
        ids = set() if items is None else set(items)
        for start, end, owners in patterns.value.search(words):
            stretches.append((start, end))
            ids |= owners
        merged: list[int] = []
        for start, end in sorted(stretches):
            if merged and start <= merged[-1]:
                merged[-1] = max(merged[-1], end)
            else:
                merged += [start, end]
        return len(words), merged, sorted(ids)

    return F.pandas_udf(of_batch, _FOUND)(text, before)
