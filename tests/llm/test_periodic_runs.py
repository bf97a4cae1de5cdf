import hashlib
import random
import re

import numpy as np
import pytest

from feedlake.llm.periodic_runs import collapse_runs, find_runs, run_summary


def brute_force(words):
    """All runs as (start, length, period), by trying every period."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        for i in range(period, n + 1):
            if i == n or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def made_up_texts(seed):
    """Lists of words with runs of many kinds: nested, overlapping, cut off, side by side."""
    rng = random.Random(seed)
    word = lambda size: f"w{rng.randrange(size)}"
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 100, ["a", "b"] * 12, ["a", "b", "c"] * 40 + ["a"]]
    for _ in range(60):
        words = []
        while len(words) < rng.randint(1, 400):
            size = rng.choice([2, 3, 300])
            block = [word(size) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 13, 40]))]
            if rng.random() < 0.3:
                block = block * rng.randint(2, 12) + [word(2)]
            words += block * rng.randint(1, 6) + block[: rng.randint(0, len(block))]
        texts.append(words)
    short, long = ["a"], ["a", "b"]  # Fibonacci words are full of runs.
    while len(long) < 900:
        short, long = long, long + short
    return [*texts, long]


@pytest.mark.parametrize("seed", range(8))
def test_finds_all_runs(seed):
    texts = made_up_texts(seed)
    _, ids = np.unique([w for t in texts for w in t], return_inverse=True)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    before = np.cumsum([0, *map(len, texts)])
    found = [[] for _ in texts]
    for start, end, period in find_runs(ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), text).tolist():
        found[text[start]].append((start - before[text[start]], end - start, period))
    assert found == [brute_force(t) for t in texts]


def test_long_text_of_one_period():
    """A period of a third of a long text, and one of a single word."""
    rng = np.random.default_rng(1)
    tail = rng.integers(1 << 60, size=100_000).astype(np.uint64)
    ids = np.concatenate([tail, tail, tail, np.zeros(300_000, np.uint64)])
    assert find_runs(ids, np.zeros(len(ids), np.int64)).tolist() == [[0, 300_000, 100_000], [300_000, 600_000, 1]]


def test_collapsed_texts(documents):
    rows = [(1, " x  " + "a b\tc\n" * 9 + "y "), (2, None), (3, ""), (4, "a " * 23), (None, "a " * 24), (4, "é " * 30)]
    result = collapse_runs(documents([(*r, "kept", 5) for r in rows], "start string", "runs bigint"))
    assert result.columns == ["doc_id", "text", "start", "n_words", "runs"]
    assert sorted((r.text or "", r.n_words, [tuple(x) for x in r.runs]) for r in result.collect()) == [
        ("", 0, []),
        ("", 0, []),
        ("a ", 24, [(0, 24, 1)]),
        ("a " * 23, 23, []),
        ("x  a b\tc\ny ", 29, [(1, 27, 3)]),
        ("é ", 30, [(0, 30, 1)]),
    ]
    assert collapse_runs(documents([])).count() == 0


def test_summary(documents):
    texts = {i: " ".join(words) for i, words in enumerate(made_up_texts(99))}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in run_summary(documents([*texts.items(), (1000, None)])).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts.get(row.doc_id, ""))
        runs = brute_force(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        milli = best[0] if best[0] is None else 1000 * best[1] // best[2]
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(row) == (row.doc_id, len(runs), *best, milli, digest(lines), digest(" ".join(w for i, w in enumerate(words) if i not in gone)))
