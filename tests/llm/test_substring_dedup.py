import random
import re

import pytest

from feedlake.llm.substring_dedup import remove_repeats


def brute_force(rows, window):
    """Kept words per doc_id, by comparing every window with every other."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i : i + window]), (d, i))
    kept = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < (d, i):
                gone.update(range(i, i + window))
        kept[d] = [x for i, x in enumerate(w) if i not in gone]
    return words, kept


@pytest.mark.parametrize("window", [4, 5, 20])
def test_agrees_with_brute_force(documents, window):
    rng = random.Random(window)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "日本", "A", "a"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(window - 2, 3 * window))] for _ in range(8)]
    rows = [(10_000, None), (10_001, ""), (10_002, " \n\t "), (10_003, "one\x0btwo\x0cthree\rfour  five six")]
    for d in range(60):
        parts = [[rng.choice(vocabulary) for _ in range(rng.randint(0, 30))] for _ in range(4)]
        parts[1:1] = rng.sample(passages, rng.randint(0, 2))
        rows.append((d, rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    rows += [(500 + d, "same text " * window) for d in range(20)]
    words, kept = brute_force(rows, window)
    result = {r.doc_id: r for r in remove_repeats(documents(rows), window, chunk_bytes=2000).collect()}
    assert set(result) == set(words)
    for d, r in result.items():
        assert (r.text or "").split() == [x for x in " ".join(kept[d]).split()]
        assert (r.n_words, r.n_removed) == (len(words[d]), len(words[d]) - len(kept[d]))
    assert sum(r.n_removed for r in result.values()) > 500


def test_white_space_nulls_and_clashing_columns(documents):
    passage = "a b\tc d"
    rows = [(1, f"x\n\n{passage}  y", "p", 7), (2, f"  q {passage}\nz\n", None, 8), (None, passage, "r", 9), (3, None, "s", 1)]
    result = remove_repeats(documents(rows, "chunk string", "n_words bigint"), 4)
    assert result.columns == ["doc_id", "text", "chunk", "n_words", "n_removed"]
    assert sorted(result.collect(), key=lambda r: r.doc_id or 99) == [
        (1, f"x\n\n{passage}  y", "p", 6, 0),
        (2, "q z\n", None, 6, 4),
        (3, None, "s", 0, 0),
        (None, "", "r", 4, 4),
    ]


def test_empty_table(documents):
    assert remove_repeats(documents([])).count() == 0
