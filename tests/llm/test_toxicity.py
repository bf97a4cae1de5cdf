import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake.llm.toxicity import DISCOUNT, _hashes, count_words, fit_toxicity, toxicity, word_evidence
from feedlake.llm.words import plain_words

#: Made up for the test: stems that mark a text as toxic, with varying endings.
STEMS = ["zorgu", "blafi", "quexo"]


def corpus(n, seed, length=60):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["an", "er", "ti", "on", "de", "la"]) for _ in range(rng.randint(1, 3)))
    texts, toxic = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randint(length // 2, length))]
        toxic.append(int(i % 5 == 0))
        for _ in range(3 * toxic[-1]):
            words.insert(rng.randrange(len(words)), rng.choice(STEMS) + word())
        texts.append(" ".join(words))
    return texts, toxic


@pytest.fixture(scope="module")
def held_out():
    """Texts without labels and what they are, by length."""
    return {length: corpus(100, 2, length) for length in (20, 60, 3000)}


@pytest.fixture(scope="module")
def long_texts():
    """A long harmless text, and the same with two toxic words."""
    texts, _ = corpus(1, 5, 20_000)
    words = [w for w in texts[0].split() if not w.startswith(tuple(STEMS))]
    return [" ".join(words), " ".join([*words, "zorguan", *words, "blafiti"])]


@pytest.fixture(scope="module")
def learned(documents, spark, held_out, long_texts):
    """A model of 1,000 labelled texts among others without labels."""
    texts, toxic = corpus(1000, 1)
    others = [t for some, _ in held_out.values() for t in some]
    return fit_toxicity(documents(enumerate([*texts, *others, *long_texts])), spark.createDataFrame([*enumerate(toxic)], "doc_id bigint, toxic int"))


def scores(model, texts):
    return model.score(model.evidence(texts)).tolist()


def test_held_out_texts(learned, held_out):
    for texts, toxic in held_out.values():
        assert [int(s >= 0.7) for s in scores(learned, texts)] == toxic


class PlainModels:
    """Kneser-Ney models of the letters in words, written down as defined: ``words`` are Counters of each class, ``others``
    further words that only the shared counts hold."""

    def __init__(self, words, others, order):
        self.order = order
        self.classes = [Counter() for _ in words]
        for runs, counted in zip(self.classes, words):
            for word, n in counted.items():
                for run in self.runs(word):
                    runs[run] += n
        vocabulary = {b" " + w + b" " for w in [*others, *words[0], *words[1]]}
        longer = {w[i:j] for w in vocabulary for j in range(2, len(w) + 1) for i in range(max(0, j - order), j - 1)}
        self.shared = Counter(run[1:] for run in longer)

    def runs(self, word):
        marked = b" " + word + b" "
        return [marked[max(0, i - self.order) : i] for i in range(2, len(marked) + 1)]

    def likely(self, run, counts=None):
        if not run:
            return 1 / 256
        counts = self.shared if counts is None else counts
        after = [counts[run[:-1] + bytes([x])] for x in range(256)]
        lower = self.likely(run[1:])
        if not sum(after):
            return lower
        return (max(counts[run] - DISCOUNT, 0) + DISCOUNT * sum(n > 0 for n in after) * lower) / sum(after)

    def evidence(self, word):
        return sum(math.log(self.likely(run, self.classes[1]) / self.likely(run, self.classes[0])) for run in self.runs(word))


def counted_words(texts, toxic):
    return [Counter(w for t, k in zip(texts, toxic) if k == label for w in plain_words(t)) for label in (0, 1)]


def test_letters_have_probabilities():
    models = PlainModels(counted_words(*corpus(200, 1)), [], 5)
    for counts in (models.shared, *models.classes):
        for context in [b" ", b"an", b"ti", b"zor", b"erti", b" zor", b" bla"]:
            assert sum(models.likely(context + bytes([x]), counts) for x in range(256)) == pytest.approx(1)


@pytest.mark.parametrize("order", [5, 8])
def test_word_evidence_is_the_ratio_of_likelihoods(spark, order):
    texts, toxic = corpus(60, 1)
    texts += ["zorgx qqq \u00e9 a \u4e16\u754c\u4e16\u754c", None]
    rows = [(t, k == 0, k == 1) for t, k in zip(texts, [*toxic, None, None])]
    words = count_words(spark.createDataFrame(rows, "text string, ordinary boolean, toxic boolean").repartition(3))
    found = {r.hash: r.evidence for r in word_evidence(words, order).collect()}
    models = PlainModels(counted_words(texts[:60], toxic), plain_words(texts[60]), order)
    different = sorted({w for t in texts for w in plain_words(t)})
    assert len(found) == len(different)
    for word in [*different[::9], *plain_words(texts[60])]:
        assert found[int(_hashes([word]).view("int64")[0])] == pytest.approx(models.evidence(word), abs=1e-4)


def test_every_labelled_document_counts(documents, spark):
    """Each of 30 insults, made up for the test, is in 8 of 30,000 toxic texts. All of them are learned."""
    rng = random.Random(4)
    insults = [" ".join("".join(rng.choices("bcfghjkmpqsuvwxz", k=8)) for _ in range(2)) for _ in range(30)]
    plain = lambda: " ".join(rng.choices(["anti", "erde", "laon", "tide"], k=4))
    rows = [(i, f"{plain()} {insults[i // 2 % 30] if i < 480 else 'zorguan blafiti'}" if i % 2 == 0 else plain()) for i in range(60_000)]
    labels = spark.range(60_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2 == 0).cast("int").alias("toxic"))
    model = fit_toxicity(documents(rows), labels)
    assert min(model.evidence(insults)) > 4 > model.evidence(["anti erde"])[0]


def test_two_toxic_words_in_a_long_text(learned, long_texts):
    harmless, toxic = scores(learned, long_texts)
    assert harmless < 0.7 <= toxic


def test_scores_in_spark(documents, spark):
    texts, toxic = corpus(600, 3)
    frame = documents([*enumerate(texts), (None, "x"), (9000, None), (9001, "")])
    labels = spark.createDataFrame([*enumerate(toxic), (None, 1), (7, None), (8, 5), (99_999, 1)], "doc_id bigint, toxic int")
    model = fit_toxicity(frame, labels)
    found = {r.doc_id: r.score for r in frame.select("doc_id", toxicity(F.col("text"), model).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in found.values())
    assert sum((found[i] >= 0.7) == t for i, t in enumerate(toxic)) >= 595
    assert found[9000] == found[9001] < 0.5


def test_without_labels(documents, spark):
    model = fit_toxicity(documents([(1, "a")]), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert scores(model, ["a b"])[0] < 0.01
