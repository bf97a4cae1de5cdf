"""Finds periodic runs, stretches in which a text says the same words over and over, on a compressed form of the text.

Re-Pair compresses the words: the most frequent pair of neighbours becomes one symbol wherever it stands, until no pair
repeats. Each round replaces the most frequent pair together with all pairs that touch no more frequent one. What is left is
paired up neighbour by neighbour, so that every text ends as one symbol.

A run lies inside some symbol and crosses the boundary between this symbol's two halves. So it is enough to look, once for
each symbol, for the runs that cross its boundary, and to translate them to all places where the symbol stands for text.
Pieces that a symbol's ends cut off are then merged into the whole run.

Only stretches that can hold a run are compressed: a run repeats each eight of its words in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from feedlake.llm.words import batches_of_text, mix, text_buffer, window_hashes, without_words, word_hashes, word_spans

_RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))

#: Fewest words of a run, and fewest times that it says its period.
LEAST, TIMES = 24, 3

#: Words in a row that a run of LEAST words always repeats, and those it repeats on one side of any of its places.
_REPEATED, _BESIDE = 8, 4


def repetitive(ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """True for the words in stretches of LEAST or more where each eight words in a row occur twice in their text.
    No run has other words."""
    kept = np.zeros(len(ids), bool)
    n = len(ids) - _REPEATED + 1
    if n < LEAST - _REPEATED + 1:
        return kept
    inside = text[:n] == text[_REPEATED - 1 :]
    grams = window_hashes(ids, _REPEATED) + text[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    twice = np.zeros(n, bool)
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    edges = np.flatnonzero(np.diff(np.concatenate([[False], twice & inside, [False]]).astype(np.int8)))
    for a, b in edges.reshape(-1, 2):
        if b - a > LEAST - _REPEATED:
            kept[a : b + _REPEATED - 1] = True
    return kept


def _same_ahead(ids: np.ndarray, a: int, b: int, end: int) -> int:
    """How many words from ``b`` on, up to ``end``, equal those from ``a`` on."""
    n, step = 0, 32
    while b + n < end:
        upto = min(step, end - b - n)
        differs = ids[a + n : a + n + upto] != ids[b + n : b + n + upto]
        first = int(differs.argmax())
        if differs[first]:
            return n + first
        n, step = n + upto, step * 4
    return n


def crossing_runs(ids: np.ndarray, start: int, boundary: int, end: int) -> list[tuple[int, int, int]]:
    """Runs of ``ids[start:end]`` with words on both sides of ``boundary``, as far as they go between these ends: first
    word, end and period. Among them is each one's smallest period."""
    words, back = ids[start:end], ids[start:end][::-1]
    middle, size = boundary - start, end - start
    found = []
    # A run has its period and four more words on at least one side of the boundary.
    for text, other, at in ((words, back, middle), (back, words, size - middle)):
        farthest = min(size // TIMES, size - at - _BESIDE)
        if farthest < 1:
            continue
        match = np.ones(farthest, bool)
        for k in range(_BESIDE):
            match &= text[at + k + 1 : at + k + 1 + farthest] == text[at + k]
        periods = np.flatnonzero(match) + 1
        while len(periods):
            period, periods = int(periods[0]), periods[1:]
            ahead = period + _same_ahead(text, at, at + period, size)
            behind = _same_ahead(other, size - at - period, size - at, size)
            if ahead + behind >= max(LEAST, TIMES * period):
                a, b = at - behind, at + ahead
                found.append((start + a, start + b, period) if text is words else (end - b, end - a, period))
            # Where this period holds, its multiples say nothing new.
            periods = periods[(periods % period > 0) | (periods > ahead)]
    return found


def _pairs_to_replace(symbols: np.ndarray) -> np.ndarray:
    """Places whose symbol and the next become one, none of them overlapping."""
    left, right = symbols[:-1], symbols[1:]
    # In a row of equal symbols, every other place begins a pair.
    change = np.flatnonzero(np.append(True, left[1:] != left[:-1]))
    row = np.repeat(change, np.diff(change, append=len(left)))
    counts = (left >= 0) & (right >= 0) & ((left != right) | ((np.arange(len(left)) - row) % 2 == 0))
    places = np.flatnonzero(counts)
    pairs, pair, often = np.unique((left[places] << 32) | right[places], return_inverse=True, return_counts=True)
    # Ranks order the pairs by frequency, equals at random; 0 is for places that hold no repeated pair.
    rank = np.zeros(len(often), np.int64)
    rank[np.lexsort((mix(pairs.view(np.uint64)), often))] = np.arange(1, len(often) + 1)
    ranks = np.zeros(len(symbols) + 1, np.int64)
    ranks[places + 1] = np.where(often > 1, rank, 0)[pair]
    return np.flatnonzero((ranks[1:-1] > ranks[:-2]) & (ranks[1:-1] > ranks[2:]))


def find_runs(ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All maximal runs of texts laid end to end, in order of first word and period: rows of
    first word, end and smallest period.

    ``ids`` are the words as numbers and ``text`` says which text each belongs to. A run has at least LEAST words and TIMES
    times its period, and no word beside it goes on with the period.
    """
    places = np.flatnonzero(repetitive(ids, text))
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # Between two stretches stands a symbol that pairs with none.
    gap = np.flatnonzero((np.diff(places) > 1) | np.diff(text[places]).astype(bool)) + 1
    _, words = np.unique(ids[places], return_inverse=True)
    words = np.insert(words, gap, -1)
    places = np.insert(places, gap, -1)

    symbols, starts = words.astype(np.int64), np.arange(len(words))
    sizes = np.ones(len(words), np.int64)
    fresh = int(words.max()) + 1
    pieces = []
    repeats = True
    while True:
        at = _pairs_to_replace(symbols) if repeats else np.zeros(0, np.int64)
        if not len(at):
            repeats = False
            at = _neighbours(symbols)
            if not len(at):
                break
            new = np.arange(len(at))
        else:
            _, new = np.unique((symbols[at] << 32) | symbols[at + 1], return_inverse=True)
        begin, middle, size = starts[at], starts[at + 1], sizes[at] + sizes[at + 1]
        pieces += _pieces(words, begin, middle, begin + size, new)
        symbols[at], sizes[at] = new + fresh, size
        fresh += int(new.max()) + 1
        rest = np.ones(len(symbols), bool)
        rest[at + 1] = False
        symbols, starts, sizes = symbols[rest], starts[rest], sizes[rest]
    return _merge(np.concatenate(pieces), places) if pieces else np.zeros((0, 3), np.int64)


def _neighbours(symbols: np.ndarray) -> np.ndarray:
    """Every other place of each stretch without a gap, if another symbol follows."""
    edge = np.flatnonzero(symbols < 0)
    first = np.append(0, edge + 1)
    place = np.arange(len(symbols)) - np.repeat(first, np.diff(first, append=len(symbols)))
    return np.flatnonzero((place[:-1] % 2 == 0) & (symbols[:-1] >= 0) & (symbols[1:] >= 0))


def _pieces(words: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray, symbol: np.ndarray) -> list[np.ndarray]:
    """The runs across the boundary of each different symbol, at all places where the symbol stands."""
    long = np.flatnonzero(end - begin >= LEAST)
    long = long[np.argsort(symbol[long], kind="stable")]
    cuts = np.flatnonzero(np.diff(symbol[long], prepend=-1))
    found = []
    for a, b in zip(cuts, np.append(cuts, len(long))[1:], strict=True):
        first = long[a]
        runs = crossing_runs(words, begin[first], middle[first], end[first])
        if runs:
            shift = begin[long[a:b]] - begin[first]
            found.append((np.array(runs)[None] + shift[:, None, None] * np.array([1, 1, 0])).reshape(-1, 3))
    return found


def _merge(pieces: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whole runs from pieces of them, each with its smallest period, at their places in the texts."""
    pieces = pieces[np.lexsort((-pieces[:, 1], pieces[:, 0], pieces[:, 2]))]
    start, end, period = pieces.T
    # Different runs of one period share fewer words than the period, so the whole run holds all its pieces.
    key = period * (int(end.max()) + 1)
    reach = np.maximum.accumulate(key + end)
    new = np.ones(len(pieces), bool)
    new[1:] = key[1:] + end[1:] > reach[:-1]
    runs = pieces[new]
    # A multiple of the smallest period gives the same run again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return np.stack([places[runs[:, 0]], places[runs[:, 1] - 1] + 1, runs[:, 2]], axis=1)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` without what periodic runs say again, plus ``n_words`` and ``runs``.

    Words are runs of characters other than space, tab and line ends; a null text has none and stays null. ``runs`` has every
    run's ``start`` (number of its first word, from 0), ``length`` and ``period`` in words, in order of start and period. A word
    goes if it is in any run after this run's first ``period`` words. Kept words keep the white space after them.
    Columns named like the new ones are replaced; all others pass through. A task holds a few megabytes of text at once, or
    one longer document.
    """
    kept = documents.drop("n_words", "runs")
    schema = StructType([*kept.schema.fields]).add("n_words", LongType()).add("runs", _RUNS)
    return kept.mapInArrow(_collapse, schema)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches_of_text(batches):
        data, offsets = text_buffer(part["text"])
        starts, ends, row = word_spans(data, offsets)
        counts = np.bincount(row, minlength=part.num_rows)
        before = np.cumsum(counts) - counts
        runs = find_runs(word_hashes(data, starts, ends), row)
        edges = np.zeros(len(row) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 1], -1)
        gone = np.cumsum(edges[:-1]) > 0
        of = row[runs[:, 0]]
        fields = {"start": runs[:, 0] - before[of], "length": runs[:, 1] - runs[:, 0], "period": runs[:, 2]}
        found = pa.StructArray.from_arrays([pa.array(x) for x in fields.values()], list(fields))
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(part.num_rows + 1)), pa.int32()), found)
        text = without_words(part["text"], data, offsets, starts, row, gone)
        columns = [text if name == "text" else part[name] for name in part.schema.names]
        yield pa.record_batch([*columns, pa.array(counts), lists], [*part.schema.names, "n_words", "runs"])


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document of ``collapse_runs``, its number of runs, the run that says its period most often with its figures, and
    digests of all runs and of the words that stay. Of equal runs the first one counts."""
    runs = F.col("runs")
    most = F.reduce(runs, runs[0], lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    found = collapse_runs(documents).select("doc_id", "text", "runs", F.when(F.size("runs") > 0, most).alias("most"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        digest(words).alias("collapsed_sha256"),
    )
