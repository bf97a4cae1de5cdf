"""Quality scores from a linear-chain conditional random field over the lines of a text.

Each line is good or bad. What a line looks like speaks for one of them, and so do the lines before and after it; weights
between neighbours' labels make it likely that a passage is good or bad as a whole. The forward-backward algorithm gives each
line's probability of being good, with all other lines taken into account. A text's quality is their mean, weighted by length.

Labels are known for whole texts only, so a text's label counts for all its lines.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.words import batches_of_text, text_buffer, window_hashes, word_hashes, word_spans

#: What is measured of every line. All but the last two are shares, from 0 to 1.
MEASURES = ("capitals", "digits", "symbols", "marks", "signs alone", "short words", "long words", "repeated words", "repeated phrases", "words", "first")

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_MARK = np.isin(_BYTES, list(b".,;:'\"-()?"))
_SYMBOL = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~(_UPPER | _LOWER | _DIGIT | _MARK)


@dataclass
class Lines:
    """The lines of a batch of texts: what is measured of each, its length in bytes, its text and its place in it."""

    measures: np.ndarray
    sizes: np.ndarray
    text: np.ndarray
    place: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    """All lines with words. A null text has none."""
    data, offsets = text_buffer(texts)
    starts, ends, row = word_spans(data, offsets)
    breaks = np.cumsum(data == 0x0A)
    # A line's words have the same text and as many line breaks before them.
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(breaks[starts]) > 0) | (np.diff(row) > 0)
    first = np.flatnonzero(new)
    if not len(first):
        return Lines(np.zeros((0, len(MEASURES))), np.zeros(0), row, row)
    words = np.diff(first, append=len(starts))
    sizes = np.add.reduceat(ends - starts, first)

    def share(marked: np.ndarray) -> np.ndarray:
        """The marked bytes in the words of each line, as a share."""
        sums = np.append(0, np.cumsum(marked[data]))
        return np.add.reduceat(sums[ends] - sums[starts], first) / sizes

    def phrases(length: int) -> np.ndarray:
        """The share of a line's words that begin a run of ``length`` words which the text has had before."""
        runs = window_hashes(hashes, length) + row[: max(len(row) - length + 1, 0)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        again = np.ones(len(row), bool)
        again[np.unique(runs, return_index=True)[1]] = False
        again[len(runs) :] = False
        return np.add.reduceat(again, first, dtype=float) / words

    hashes = word_hashes(data, starts, ends)
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
    signs = np.append(0, np.cumsum((_SYMBOL | _MARK)[data]))
    length = ends - starts
    text = row[first]
    place = np.arange(len(first)) - np.searchsorted(text, text)
    measures = [
        share(_UPPER) / np.maximum(share(_UPPER | _LOWER), 1e-9),
        share(_DIGIT),
        share(_SYMBOL),
        share(_MARK),
        np.add.reduceat(signs[ends] - signs[starts] == ends - starts, first, dtype=float) / words,
        np.add.reduceat(length <= 3, first, dtype=float) / words,
        np.add.reduceat(length > 12, first, dtype=float) / words,
        np.add.reduceat(same, first, dtype=float) / words,
        phrases(3),
        np.log1p(words) / 5,
        place == 0,
    ]
    return Lines(np.stack(measures, axis=1).astype(float), sizes.astype(float), text, place)


def features(lines: Lines) -> np.ndarray:
    """What speaks for each line's label: its own measures, those of the lines before and after it, and a constant. Each
    measure counts by itself and by its root, which sets small shares apart."""
    own = np.concatenate([lines.measures, np.sqrt(lines.measures)], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    follows = np.flatnonzero(lines.place > 0)
    before[follows], after[follows - 1] = own[follows - 1], own[follows]
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1)


def _products(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Of each 2 x 2 matrix, the product of all from its text's first one to itself, up to a factor. Products of
    neighbours are joined, then those of twice as many, so a long text takes few rounds."""
    found, reach = steps / steps.max(axis=(1, 2), keepdims=True), 1
    while len(place) and reach <= place.max():
        later = np.flatnonzero(place >= reach)
        joined = found[later - reach] @ found[later]
        found[later] = joined / joined.max(axis=(1, 2), keepdims=True)
        reach *= 2
    return found


@dataclass
class QualityModel:
    """Weights of the features of a good line and of each pair of neighbours' labels (bad, good), and the ``usual`` quality,
    for texts that have nothing to judge by."""

    weights: np.ndarray
    neighbours: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    usual: float = 0.5

    def marginals(self, evidence: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probabilities of being bad and good, and those of its label and the one before it together."""
        last = np.append(place[1:] == 0, True)
        own = np.stack([np.exp(-np.maximum(evidence, 0)), np.exp(np.minimum(evidence, 0))], axis=1)
        steps = np.exp(self.neighbours) * own[:, None, :]
        # A first line has no label before it, so both rows are alike.
        steps[place == 0] = own[place == 0][:, None, :]
        ahead = _products(steps, place)[:, 0]
        # The same from the end: what follows a line, by the line's label.
        left = np.zeros(len(place), int)
        ends = np.flatnonzero(last)
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(place))
        following = np.ones((len(place), 2, 2))
        following[~last] = steps[np.flatnonzero(~last) + 1]
        behind = _products(following[::-1].transpose(0, 2, 1), left[::-1])[::-1][:, 0]
        single = ahead * behind
        single /= single.sum(axis=1, keepdims=True)
        pairs = np.zeros((len(place), 2, 2))
        later = np.flatnonzero(place > 0)
        pairs[later] = ahead[later - 1][:, :, None] * steps[later] * behind[later][:, None, :]
        pairs[later] /= pairs[later].sum(axis=(1, 2), keepdims=True)
        return single, pairs

    def score(self, lines: Lines, texts: int) -> np.ndarray:
        """The quality of each of ``texts`` texts, from 0 to 1: the mean of its lines' probabilities of being good, weighted by
        length. A text without words has the usual quality."""
        single, _ = self.marginals(features(lines) @ self.weights, lines.place)
        sizes = np.bincount(lines.text, lines.sizes, texts)
        mean = np.bincount(lines.text, lines.sizes * single[:, 1], texts) / np.maximum(sizes, 1)
        return np.where(sizes > 0, mean.clip(0, 1), self.usual)


def train(lines: Lines, good: np.ndarray, steps: int = 100, rate: float = 0.2, penalty: float = 1e-3) -> QualityModel:
    """Fit the model to texts' lines, all ``good`` (1) or bad (0) by their text, by Adam steps on the likelihood of all labels."""
    known = features(lines)
    model = QualityModel(np.zeros(known.shape[1]))
    if not len(known):
        return model
    scale = np.maximum(known.std(axis=0), 1e-3)
    known = known / scale
    weight = np.full(len(good), 1 / len(good))
    later = np.flatnonzero(lines.place > 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[later - 1], good[later]), weight[later])
    values = [model.weights, model.neighbours]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        single, pairs = model.marginals(known @ model.weights, lines.place)
        slopes = [known.T @ (weight * (good - single[:, 1])), seen - (weight[:, None, None] * pairs).sum(axis=0)]
        for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
            slope = slope - penalty * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights /= scale
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 20_000) -> QualityModel:
    """A model learned from about ``sample`` of the documents that have labels, chosen by a hash of ``doc_id`` among all.

    ``labels`` has ``doc_id`` and ``quality``, 1 or 0; other values and ids without a document are left out, and an id with both
    counts as 0. Texts of over ``longest`` characters aren't learned from. So what reaches the driver has a fixed bound.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").alias("labelled"))
    known = known.agg(F.min("quality").alias("quality"))
    total = known.count()
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) / float(1 << 30) * total < sample)
    texts = documents.where(F.length("text") <= longest).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    rows = texts.select("doc_id", "text", F.col("quality").cast("int").alias("quality")).orderBy("doc_id", "text").toArrow()
    good = rows["quality"].to_numpy()
    lines = read_lines(rows["text"])
    model = train(lines, good[lines.text])
    model.usual = float(good.mean()) if len(good) else 0.5
    return model


def quality(text: Column, model: QualityModel) -> Column:
    """The model's score of every text of a column: the probability, from 0 to 1, that it is good. Whole texts count."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def of_batch(texts: pa.Array) -> pa.Array:
        parts = batches_of_text([pa.record_batch([texts], ["text"])])
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(read_lines(p["text"]), p.num_rows) for p in parts)]))

    return F.arrow_udf(of_batch, "double")(text)
