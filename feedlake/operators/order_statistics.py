"""Finds positions in the order of an integer key from counts of its ranges, without sorting all keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges that are counted at once, and the number of keys that are few enough to sort.
RANGES, FEW = 1024, 10_000


def key_at(rows: DataFrame, key: str, n: int) -> int | None:
    """The key at zero-based place ``n`` in ascending order of a BIGINT ``key``, or None past the end. Nulls don't count.

    Keys are counted by their leading bits, then those in the range that holds the place by their next bits, and so on.
    Only the keys of the last range are sorted.
    """
    keys = rows.select(key).where(F.col(key).isNotNull())
    low, high = keys.agg(F.min(key), F.max(key)).first()
    if low is None or n < 0:
        return None
    while low < high:
        shift = max((high - low).bit_length() - RANGES.bit_length() + 1, 0)
        some = keys.where(F.col(key).between(low, high))
        counts = some.groupBy(F.shiftright(key, shift).alias("range")).count().orderBy("range").collect()
        for part, count in counts:
            if n < count:
                break
            n -= count
        else:
            return None
        low, high = max(low, part << shift), min(high, (part + 1 << shift) - 1)
        if count <= FEW and low < high:
            return keys.where(F.col(key).between(low, high)).orderBy(key).offset(n).first()[0]
    return low if n < keys.where(F.col(key) == low).count() else None


def even_limits(count: Callable[[int, int, int], dict[int, int]], low: int, high: int, parts: int) -> list[int]:
    """First keys of the second and later of at most ``parts`` ranges of [low, high] that hold about as many rows each.

    ``count(low, high, width)`` gives the rows in each range of ``width`` keys from ``low`` on, by the range's number. Ranges with
    more than a quarter of a part's rows are counted again in smaller ones, down to single keys.
    """
    found: list[tuple[int, int]] = []
    total, waiting = None, [(low, high)]
    while waiting:
        first, last = waiting.pop()
        width = -(-(last - first + 1) // RANGES)
        counts = count(first, last, width)
        total = sum(counts.values()) if total is None else total
        for part, rows in counts.items():
            begin = first + part * width
            if width > 1 and rows * parts * 4 > total:
                waiting.append((begin, min(begin + width - 1, last)))
            else:
                found.append((begin, rows))
    limits, held, before = [], 0, 0
    for begin, rows in sorted(found):
        # A range ends where it comes nearest to its share.
        if held and before + rows / 2 > total * (len(limits) + 1) / parts and len(limits) < parts - 1:
            limits.append(begin)
            held = 0
        held, before = held + rows, before + rows
    return limits
