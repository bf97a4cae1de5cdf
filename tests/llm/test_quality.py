import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlake.llm.quality import MEASURES, QualityModel, fit_quality, quality, read_lines


def test_marginals_are_those_of_all_labellings():
    rng = np.random.default_rng(0)
    sizes = (1, 2, 3, 7, 4)
    place = np.concatenate([np.arange(n) for n in sizes])
    evidence = rng.normal(size=len(place)) * 3
    model = QualityModel(np.zeros(1), rng.normal(size=(2, 2)) * 2)
    single, pairs = model.marginals(evidence, place)
    start = 0
    for n in sizes:
        own, both = np.zeros((n, 2)), np.zeros((n, 2, 2))
        for labels in itertools.product((0, 1), repeat=n):
            weight = np.exp(np.dot(evidence[start : start + n], labels) + sum(model.neighbours[a, b] for a, b in itertools.pairwise(labels)))
            for i, label in enumerate(labels):
                own[i, label] += weight
                both[i, labels[i - 1], label] += weight * (i > 0)
        assert single[start : start + n] == pytest.approx(own / own[0].sum())
        assert pairs[start : start + n] == pytest.approx(both / own[0].sum())
        start += n


def test_measures():
    texts = ["AB cd. 12 $$ x\n\n \nsame same a b c a b c\r\n", None, "", "\n", "é ab\nlengthy-wordings"]
    lines = read_lines(pa.array(texts))
    assert lines.text.tolist() == [0, 0, 4, 4] and lines.place.tolist() == [0, 1, 0, 1] and lines.sizes.tolist() == [10, 14, 4, 16]
    measured = [dict(zip(MEASURES, m)) for m in lines.measures.tolist()]
    assert measured[0]["capitals"] == pytest.approx(2 / 5) and measured[0]["symbols"] == pytest.approx(2 / 10)
    assert measured[0]["signs alone"] == pytest.approx(1 / 5) and measured[0]["digits"] == pytest.approx(2 / 10)
    assert measured[1]["repeated words"] == pytest.approx(1 / 8) and measured[1]["repeated phrases"] == pytest.approx(1 / 8)
    assert (measured[3]["long words"], measured[3]["short words"], measured[3]["first"]) == (1, 0, 0)


def corpus(n, seed):
    """Texts of sentences, made up for the test; every fourth is spoilt by shouting, symbols or repetition."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["an", "er", "ti", "on", "de", "la"]) for _ in range(rng.randint(1, 4)))
    spoil = [lambda w: w.upper() + "!!", lambda w: w + "%%%", lambda w: "again", lambda w: w + " |"]
    texts = []
    for i in range(n):
        change = rng.choice(spoil) if i % 4 == 0 else lambda w: w
        texts.append("\n".join(" ".join(change(word()) for _ in range(rng.randint(5, 20))) + "." for _ in range(rng.randint(1, 12))))
    return texts, [int(i % 4 > 0) for i in range(n)]


def test_held_out_texts(documents, spark):
    texts, good = corpus(900, 1)
    odd = [(None, "x"), (5000, None), (5001, ""), (5002, "word " * 50_000), (5003, "\n".join(["a fine line."] * 20_000))]
    frame = documents([*enumerate(texts), *odd])
    # Labels that can't be learned from: without an id, a value or a document, and a repeated one.
    labels = spark.createDataFrame([*enumerate(good[:600]), (None, 1), (7, None), (8, 5), (99_999, 1), (1, 1)], "doc_id bigint, quality int")
    model = fit_quality(frame, labels, sample=500)
    found = {r.doc_id: r.score for r in frame.select("doc_id", quality(F.col("text"), model).alias("score")).collect()}
    assert len(found) == 905 and all(0 <= s <= 1 for s in found.values())
    assert sum((found[i] >= 0.5) == good[i] for i in range(600, 900)) >= 297
    assert found[5000] == found[5001] == model.usual > 0.5 > found[5002]


def test_part_of_a_text(documents, spark):
    """A text's quality falls with the share of it that is bad."""
    texts, good = corpus(600, 3)
    model = fit_quality(documents(enumerate(texts)), spark.createDataFrame([*enumerate(good)], "doc_id bigint, quality int"))
    fine, spoilt = "\n".join(t for t, g in zip(texts[:80], good) if g), "\n".join(w.upper() + "!! " for w in texts[1].split()) * 30
    scores = model.score(read_lines(pa.array([fine, fine + "\n" + spoilt, spoilt])), 3)
    assert scores[0] > 0.9 > scores[1] > 0.1 > scores[2]


def test_without_labels(documents, spark):
    frame = documents([(1, "a b")])
    model = fit_quality(frame, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert frame.select(quality(F.col("text"), model).alias("score")).first().score == 0.5
    assert documents([]).select(quality(F.col("text"), model)).count() == 0
