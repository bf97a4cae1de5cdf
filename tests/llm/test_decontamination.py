import random
import re

import pytest

from feedlake.llm.decontamination import find_benchmarks


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, length):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        w = words_of(item)
        windows = [w[i : i + length] for i in range(len(w) - length + 1)] or [w]
        for window in windows:
            for i in range(len(words) - len(window) + 1) if window else ():
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found |= {item_id} - {None}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("per_pass", [200_000, 7])
def test_agrees_with_brute_force(spark, documents, per_pass):
    rng = random.Random(3)
    vocabulary = ["the", "of", "The", "é1", "日本", "x", "y", "z9"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randint(5, 12))) for i in range(12)] + [(20, "x"), (21, None), (22, "?!"), (None, "y z9"), (2, "the the")]
    rows = [(d, " ".join([text(rng.randint(0, 20)), rng.choice(items)[1] or "", text(3)])) for d in range(60)]
    rows += [(100, None), (101, ""), (102, "..."), (None, "x y z9")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    result = find_benchmarks(documents(rows), benchmark, 5, per_pass)
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in result.collect()} == {d: brute_force(t, items, 5) for d, t in rows}


def test_empty_tables_and_clashing_columns(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    frame = documents([(1, "a b", "kept", "replaced")], "spans string", "items string")
    assert [tuple(r) for r in find_benchmarks(frame, none).collect()] == [(1, "a b", "kept", [], 2, 0)]
    assert find_benchmarks(documents([]), none).count() == 0
