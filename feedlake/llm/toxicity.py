"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models read words letter by letter, so an insult's inflected or misspelt forms count like the forms
seen in training. Each class has its own counts of letter runs of the full length, from all labelled documents. Where a
class has seen little, both fall back on the same continuation counts, gathered from all documents, so a rare but
harmless word has about the same likelihood in both. A word's evidence is the difference of its two
log-likelihoods. A text is scored by the mean evidence of its few most telling different words, not by the sum
over all words, so an insult weighs the same in a short post and in a book, wherever in the text it stands.

Words are counted and weighed by Spark, each different word once. A run of letters is a 64-bit number with the last letter
in its lowest byte, so a run's ending is a mask and what comes before its last letter is a shift.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.words import plain_buffer, plain_words, word_hashes, word_spans
from feedlake.session import ensure_checkpoint_dir

#: Mass taken from every seen run of letters and given to the shared model.
DISCOUNT = 0.75

#: Letters in the runs that the driver counts: so few that their number depends on the alphabet, not on the corpus.
SHORT = 4

#: Different words that a task holds before it passes their counts on.
HELD_WORDS = 300_000

#: Likelihoods of runs: the runs in order, and the likelihood of each one's last letter after the others.
Likelihoods = tuple[np.ndarray, np.ndarray]


def _ending(runs: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` letters of every run."""
    return runs & np.uint64((1 << 8 * length) - 1)


def _look_up(table: Likelihoods, runs: np.ndarray) -> np.ndarray:
    return table[1][np.searchsorted(table[0], runs)]


def letter_runs(words: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter of every word and the word's end, the run of up to ``order`` letters that ends there: the word's
    index, the run and its length."""
    data = np.frombuffer(b"".join(b" %b " % w for w in words), np.uint8).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    runs = data.copy()
    for k in range(1, order):
        runs[k:] |= np.where(place[k:] >= k, data[:-k], np.uint64(0)) << np.uint64(8 * k)
    ends = place > 0
    return word[ends], runs[ends], np.minimum(place[ends] + 1, order)


def shared_likelihoods(runs: np.ndarray, lengths: np.ndarray, order: int, shorter: Likelihoods, least: int) -> dict[int, Likelihoods]:
    """Likelihoods for each length from ``least`` to ``order`` - 1, by the number of different longer runs that end in a
    run. ``shorter`` has those of the length before."""
    counts, longer = {}, np.unique(runs[lengths == order])
    for length in range(order - 1, least - 1, -1):
        counts[length] = np.unique(_ending(longer, length), return_counts=True)
        longer = np.union1d(counts[length][0], runs[lengths == length])
    found = {least - 1: shorter}
    for length in range(least, order):
        ends, n = counts[length]
        found[length] = ends, _smoothed(ends, n, _look_up(found[length - 1], _ending(ends, length - 1)))
    return found


def _smoothed(runs: np.ndarray, n: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Likelihood of each run's last letter after the others, by the runs' counts and the ``lower`` likelihoods behind them."""
    _, context = np.unique(runs >> np.uint64(8), return_inverse=True)
    total, kinds = np.bincount(context, n)[context], np.bincount(context, n > 0)[context]
    return np.where(total > 0, (np.maximum(n - DISCOUNT, 0) + DISCOUNT * kinds * lower) / np.maximum(total, 1), lower)


def run_evidence(runs: np.ndarray, lengths: np.ndarray, counts: list[np.ndarray], shared: dict[int, Likelihoods]) -> np.ndarray:
    """How much likelier toxic texts make each run's last letter than ordinary ones, as a logarithm. ``runs`` are different,
    and all that share what comes before the last letter are there. ``counts`` are those of ordinary and toxic texts."""
    lower = np.ones(len(runs))
    for length in np.unique(lengths):
        some = lengths == length
        lower[some] = _look_up(shared[length - 1], _ending(runs[some], length - 1))
    ordinary, toxic = (_smoothed(runs, n, lower) for n in counts)
    return np.log(toxic / ordinary)


def _batches(schema: dict[str, pa.DataType], *columns: np.ndarray | list) -> Iterator[pa.RecordBatch]:
    """Columns as Arrow batches of moderate size."""
    for k in range(0, len(columns[0]), 50_000):
        yield pa.record_batch([pa.array(c[k : k + 50_000], t) for c, t in zip(columns, schema.values(), strict=True)], list(schema))


def count_words(documents: DataFrame) -> DataFrame:
    """Per different ``word`` of all texts, how often it occurs in the documents marked ``ordinary`` and ``toxic``."""
    schema = {"word": pa.binary(), "ordinary": pa.int64(), "toxic": pa.int64()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        counts: tuple[dict[bytes, int], dict[bytes, int]] = {}, {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            words = sorted(seen)  # neighbours compress well between tasks
            yield from _batches(schema, words, *([c.get(w, 0) for w in words] for c in counts))
            for held in (seen, *counts):
                held.clear()

        for batch in batches:
            for text, *marks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = plain_words(text)
                seen.update(words)
                for of_class, marked in zip(counts, marks, strict=True):
                    for word in words if marked else ():
                        of_class[word] = of_class.get(word, 0) + 1
                if len(seen) > HELD_WORDS:
                    yield from passed_on()
        yield from passed_on()

    counted = documents.select("text", "ordinary", "toxic").mapInArrow(count, "word binary, ordinary long, toxic long")
    return counted.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _hashes(words: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b" ".join(words), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    return word_hashes(data, starts, ends)


def word_evidence(words: DataFrame, order: int = 8) -> DataFrame:
    """Per word of ``count_words``, as a ``hash``, the logarithm of its likelihood in toxic texts by that in ordinary ones.

    Letter runs have up to ``order`` bytes, from 5 to 8. Runs whose last letter follows the same three go to the same task,
    which thus has all counts that their likelihoods need, except those of short runs.
    """
    ensure_checkpoint_dir(words.sparkSession)
    # Numbers of neighbouring words compress well between tasks; hashes don't.
    words = words.checkpoint().withColumn("id", F.monotonically_increasing_id())
    counted = {"ordinary": pa.int64(), "toxic": pa.int64()}

    def short_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, runs, lengths = letter_runs(batch["word"].to_pylist(), SHORT)
            place = np.arange(len(word)) - np.searchsorted(word, word)
            n = [np.where(place < SHORT - 1, batch[c].to_numpy()[word], 0) for c in counted]
            for length in range(2, SHORT + 1):
                some = lengths >= length
                # Only a word's first letters have such short runs to themselves; others only end in them.
                own = (lengths == length)[some]
                different, at = np.unique(_ending(runs[some], length), return_inverse=True)
                sums = [np.bincount(at, np.where(own, c[some], 0)).astype(np.int64) for c in n]
                yield from _batches({"run": pa.int64(), "length": pa.int32()} | counted, different.view(np.int64), np.full(len(different), length), *sums)

    short = words.mapInArrow(short_runs, "run long, length int, ordinary long, toxic long").groupBy("run", "length")
    table = short.agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
    runs, lengths = table["run"].to_numpy().view(np.uint64), table["length"].to_numpy()
    start = np.zeros(1, np.uint64), np.full(1, 1 / 256)
    shared = shared_likelihoods(runs, lengths, SHORT, start, 1)
    # Runs that start a word begin with a space.
    first = runs >> (8 * (lengths - 1)).astype(np.uint64) == 0x20
    by_run = np.argsort(runs[first])
    runs, lengths, counts = runs[first][by_run], lengths[first][by_run], [table[c].to_numpy()[first][by_run] for c in counted]
    known = words.sparkSession.sparkContext.broadcast(((runs, run_evidence(runs, lengths, counts, shared)), shared[SHORT - 1]))

    def first_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch["word"].to_pylist()
            word, runs, lengths = letter_runs(listed, order)
            some = lengths <= SHORT
            sums = np.bincount(word[some], _look_up(known.value[0], runs[some]), len(listed))
            yield from _batches({"id": pa.int64(), "evidence": pa.float32(), "hash": pa.int64()}, batch["id"].to_numpy(), sums, _hashes(listed).view(np.int64))

    def long_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, runs, lengths = letter_runs(batch["word"].to_pylist(), order)
            some = lengths > SHORT
            word, runs = word[some], runs[some].view(np.int64)
            yield from _batches({"run": pa.int64(), "id": pa.int64()} | counted, runs, batch["id"].to_numpy()[word], *(batch[c].to_numpy()[word] for c in counted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema({"run": pa.int64(), "id": pa.int64()} | counted))
        runs, at = np.unique(rows["run"].to_numpy().view(np.uint64), return_inverse=True)
        if len(runs):
            lengths = sum((runs >> np.uint64(8 * k) > 0).astype(int) for k in range(order))
            counts = [np.bincount(at, rows[c].to_numpy()) for c in counted]
            shared = shared_likelihoods(runs, lengths, order, known.value[1], SHORT)
            found = run_evidence(runs, lengths, counts, shared)[at]
            telling = found != 0
            yield from _batches({"id": pa.int64(), "evidence": pa.float32()}, rows["id"].to_numpy()[telling], found[telling])

    before = F.shiftrightunsigned("run", 8).bitwiseAND(F.lit((1 << 8 * (SHORT - 1)) - 1))
    # A run's letters and the low bytes of a number stand side by side, which compresses better than the other way round.
    ends = words.mapInArrow(long_runs, "run long, id long, ordinary long, toxic long").repartition(before)
    starts = words.mapInArrow(first_letters, "id long, evidence float, hash long")
    parts = starts.unionByName(ends.mapInArrow(weigh, "id long, evidence float"), allowMissingColumns=True)
    return parts.groupBy("id").agg(F.max("hash").alias("hash"), F.sum("evidence").cast("float").alias("evidence")).drop("id")


@dataclass
class ToxicityModel:
    """The words that speak for a toxic text, as hashes in order with their evidence, and how evidence becomes a score.

    ``telling`` words decide a text's score; with more than one, a single odd word doesn't.
    """

    hashes: np.ndarray
    weights: np.ndarray
    telling: int = 2
    slope: float = 0.0
    bias: float = 0.0

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per text, the mean evidence of the ``telling`` different words that have most of it. Words that a short text
        lacks, and those that speak for an ordinary text, count as 0."""
        data, offsets = plain_buffer(texts)
        starts, ends, row = word_spans(data, offsets)
        if not len(starts) or not len(self.hashes):
            return np.zeros(len(texts))
        words = word_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        known = self.hashes[at] == words
        row, at = np.unique(np.stack([row[known], at[known]]), axis=1) if known.any() else (row[:0], at[:0])
        by_weight = np.lexsort([-self.weights[at], row])
        row, at = row[by_weight], at[by_weight]
        most = np.arange(len(row)) - np.searchsorted(row, row) < self.telling
        return np.bincount(row[most], self.weights[at[most]], len(texts)) / self.telling

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> None:
        """Logistic regression of the label on the evidence, by Newton's method; ``n`` texts have each pair of them.
        Without texts of both classes every score is the share of toxic ones, or 0 if there are no texts."""
        share = float((toxic * n).sum() / max(n.sum(), 1))
        if not 0 < share < 1:
            self.slope, self.bias = 0.0, math.log((share + 1e-6) / (1 - share + 1e-6))
            return
        x = np.stack([evidence, np.ones(len(evidence))], axis=1)
        w = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -700, 700)))
            hessian = (x.T * (n * p * (1 - p))) @ x + 0.01 * np.eye(2)
            w += np.linalg.solve(hessian, x.T @ (n * (toxic - p)) - 0.01 * w)
        self.slope, self.bias = map(float, w)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """The probability that texts with this evidence are toxic, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.bias, -700, 700)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, order: int = 8) -> ToxicityModel:
    """A model for scoring the texts of ``documents``, learned from all that have labels, with shared counts from the others too.
    Words that no document has are no evidence, so texts to be scored belong among ``documents``, labelled or not.

    ``labels`` has ``doc_id`` and ``toxic``, 1 or 0; other values and ids without a document are left out. Three quarters of
    the labelled documents are counted; the rest, whose words the classes' counts don't hold, calibrate the score.
    What reaches the driver are the labels and a hash and a weight for every different word that speaks for a toxic text.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").alias("labelled"))
    known = known.agg(F.max(F.col("toxic") == 0).alias("ordinary"), F.max(F.col("toxic") == 1).alias("toxic"))
    held = F.pmod(F.xxhash64("labelled"), F.lit(4)) == 3
    texts = documents.select("doc_id", "text")
    same = F.col("doc_id") == F.col("labelled")
    marked = texts.join(F.broadcast(known.where(~held)), same, "left")
    found = word_evidence(count_words(marked), order).where("evidence > 0").toArrow()
    hashes, weights = found["hash"].to_numpy().view(np.uint64), found["evidence"].to_numpy()
    by_hash = np.argsort(hashes)
    model = ToxicityModel(hashes[by_hash], weights[by_hash])
    rest = texts.join(F.broadcast(known.where(held)), same)
    classes = F.array_compact(F.array(F.when(F.col("ordinary"), 0), F.when(F.col("toxic"), 1)))
    pairs = rest.select(F.round(_evidence(F.col("text"), model), 2).alias("evidence"), F.explode(classes).alias("toxic"))
    counts = pairs.groupBy("evidence", "toxic").count().orderBy("evidence", "toxic").toArrow()
    model.calibrate(*(counts[c].to_numpy() for c in ("evidence", "toxic", "count")))
    return model


def _evidence(text: Column, model: ToxicityModel) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(model)

    def of_batch(texts: pd.Series) -> pd.Series:
        # Some texts at a time, so that a batch of long ones takes no more memory than one of short ones.
        ends = np.flatnonzero(np.diff(texts.str.len().fillna(0).cumsum() // 1_000_000, append=-1))
        parts = [shared.value.evidence(texts.iloc[a:b].tolist()) for a, b in zip([0, *ends + 1], ends + 1, strict=False)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return F.pandas_udf(of_batch, "double")(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The model's score of every text of a column: the probability, from 0 to 1, that it is toxic.
    A text without words, nulls included, gets the score of no evidence."""
    return 1 / (1 + F.exp(-(_evidence(text, model) * model.slope + model.bias)))
