"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the bytes of a fixed-length window. Each filter keeps its strongest response,
and a softmax over these responses gives the languages' probabilities. The network is trained in NumPy on a
bounded sample of labelled windows. A text is cut into windows over its whole length, and their probabilities are
averaged by the bytes that they cover.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes in a window.
WINDOW = 128

#: Widths of the filters, and the number of filters of each width.
WIDTHS, FILTERS = (2, 3, 4), 12

#: Numbers that stand for a byte.
DEPTH = 8


@dataclass
class LanguageModel:
    """A trained network. ``predict`` gives a text's language and its probability."""

    languages: list[str]
    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter in every window, and where it is."""
        letters = self.bytes[windows]
        places = windows.shape[1] - max(WIDTHS) + 1
        patches = np.concatenate([letters[:, k : k + places] for k in range(max(WIDTHS))], axis=2)
        values = patches.reshape(-1, patches.shape[2]) @ self.filters
        values = values.reshape(len(windows), places, -1)
        at = values.argmax(axis=1)
        return np.take_along_axis(values, at[:, None], axis=1)[:, 0] + self.bias, at

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self.responses(windows[k : k + 256])[0], 0) for k in range(0, len(windows), 256)]
        return _softmax(np.concatenate(parts) @ self.output + self.output_bias)

    def predict(self, texts: list[str | None]) -> tuple[list[str | None], list[float]]:
        """Language and probability of every text; None and 0 for texts without bytes, or if there are no languages."""
        data = [(t or "").encode() for t in texts]
        counts = np.array([-(-len(d) // WINDOW) for d in data], int)
        if not counts.sum() or not self.languages:
            return [None] * len(texts), [0.0] * len(texts)
        padded = b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, counts, strict=True))
        windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
        weighted = self.probabilities(windows) * (windows > 0).sum(axis=1, keepdims=True)
        rows = np.repeat(np.arange(len(texts)), counts)
        total = np.stack([np.bincount(rows, column, len(texts)) for column in weighted.T], axis=1)
        share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        best = share.argmax(axis=1)
        return [self.languages[b] if n else None for b, n in zip(best, counts, strict=True)], share.max(axis=1).clip(0, 1).tolist()


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 0) -> LanguageModel:
    """Fit a network to one window from the start of every text, by Adam steps on the cross-entropy."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    windows = np.frombuffer(b"".join(t.encode()[:WINDOW].ljust(WINDOW, b"\0") for t in texts), np.uint8).reshape(-1, WINDOW)
    truth = np.searchsorted(names, languages) if names else np.zeros(0, int)
    n = len(WIDTHS) * FILTERS
    # A narrow filter is a wide one whose last letters weigh nothing.
    inside = np.repeat([[k < w for w in WIDTHS] for k in range(max(WIDTHS))], FILTERS, axis=1).repeat(DEPTH, axis=0)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    weights = [draw(256, DEPTH, scale=0.5), draw(max(WIDTHS) * DEPTH, n, scale=0.2) * inside, np.zeros(n, np.float32), draw(n, len(names), scale=0.1), np.zeros(len(names), np.float32)]
    model = LanguageModel(names, *weights)
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps = [part for _ in range(epochs) for part in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch))]
    for step, part in enumerate(steps if len(names) > 1 else [], start=1):
        some = windows[part]
        values, at = model.responses(some)
        active = np.maximum(values, 0)
        error = _softmax(active @ model.output + model.output_bias)
        error[np.arange(len(part)), truth[part]] -= 1
        error /= len(part)
        back = (error @ model.output.T) * (values > 0)
        # Only the letters under a filter's strongest response learn from it.
        letters = some[np.arange(len(part))[:, None, None], at[:, :, None] + np.arange(max(WIDTHS))]
        seen = model.bytes[letters].reshape(len(part), n, -1)
        to_bytes = np.zeros_like(model.bytes)
        np.add.at(to_bytes, letters, (back[:, :, None] * model.filters.T).reshape(*letters.shape, DEPTH))
        slopes = [to_bytes, np.einsum("bf,bfd->df", back, seen) * inside, back.sum(axis=0), active.T @ error, error.sum(axis=0)]
        pace = rate * (1 - step / (len(steps) + 1))
        for weight, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            weight -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def fit_languages(documents: DataFrame, per_language: int = 1500, per_document: int = 4) -> LanguageModel:
    """A network learned from windows at hashed places in about ``per_language`` documents of each ``lang``.

    Documents are chosen by a hash of ``doc_id``. The sample, ``per_document`` windows from each, is all that reaches
    the driver. Rows without a text, a language or an id are left out.
    """
    known = documents.where("text is not null and lang is not null and doc_id is not null").select("doc_id", "lang", "text")
    counts = known.groupBy("lang").count().withColumnRenamed("lang", "of")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # One row for each output of the network, so small enough to broadcast; the texts stay where they are.
    chosen = known.join(F.broadcast(counts), F.col("lang") == F.col("of")).where(chance * F.col("count") < per_language)
    place = lambda k: F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    parts = F.array(*[F.substring("text", place(k), F.lit(WINDOW)) for k in range(per_document)])
    sample = chosen.select("doc_id", "lang", F.explode(parts).alias("part")).collect()
    sample.sort(key=lambda r: (r.doc_id, r.lang, r.part))
    return train([r.part for r in sample], [r.lang for r in sample])


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for every text of a column. A text without letters is ``und``, with score 0."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def of_batch(texts: pd.Series) -> pd.DataFrame:
        # Some texts at a time, so that a batch of long ones takes no more memory than one of short ones.
        ends = np.flatnonzero(np.diff(texts.str.len().fillna(0).cumsum() // 1_000_000, append=-1))
        parts = [shared.value.predict(texts.iloc[a:b].tolist()) for a, b in zip([0, *ends + 1], ends + 1, strict=False)]
        return pd.DataFrame({"lang": [x for p in parts for x in p[0]], "score": [x for p in parts for x in p[1]]})

    found = F.pandas_udf(of_batch, "lang string, score double")(text)
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & found["lang"].isNotNull()
    return F.struct(F.when(known, found["lang"]).otherwise("und").alias("lang"), F.when(known, found["score"]).otherwise(0.0).alias("score"))
