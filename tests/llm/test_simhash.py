import itertools
import random

import pytest
import xxhash

from feedlake.llm.simhash import _links, covering_masks, fingerprint, keep_first, near_duplicate_groups


def slow_fingerprint(text):
    words = [w for w in text.lower().replace("\n", " ").split(" ") if w]
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", ["One", "a b", "a B c", "x y z x y z x y z q", "é a\nb  ñ 日本 q"])
def test_fingerprint(text):
    assert fingerprint(text) % (1 << 64) == slow_fingerprint(text)


def test_fingerprint_without_words():
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n\t") == 0


def test_fingerprint_hash_is_the_one_of_sql(spark):
    assert spark.sql("select xxhash64('one two three')").first()[0] == fingerprint("One two THREE")


@pytest.mark.parametrize("bits", [(1 << 64) - 1, 0x0F0F00FF00FF0F01])
def test_some_mask_avoids_any_three_positions(bits):
    masks = covering_masks(3, bits)
    positions = [1 << p for p in range(64) if bits >> p & 1]
    assert all(any(not m & (a | b | c) for m in masks) for a, b, c in itertools.combinations(positions, 3))


def components(values, radius):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= radius:
            root[find(a)] = find(b)
    return {frozenset(v for v in values if find(v) == r) for r in map(find, values)}


@pytest.mark.parametrize("crowded", [1000, 2])
def test_links_join_what_all_pairs_would(spark, crowded):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(30)}
    for v in list(values)[:6]:
        for _ in range(40):
            v ^= sum(1 << p for p in rng.sample(range(64), rng.randint(1, 4)))
            values.add(v)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    rows = _links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 3, crowded).collect()
    links = {(signed[r.a], signed[r.b]) for r in rows}
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {v: {v} for v in values}
    for a, b in links:
        if root[a] is not root[b]:
            root[a] |= root[b]
            for v in root[b]:
                root[v] = root[a]
    assert {frozenset(s) for s in root.values()} == components(values, 3)


def test_groups(documents):
    rng = random.Random(1)
    texts = {d: " ".join(str(rng.randrange(1000)) for _ in range(300)) for d in range(40)}
    texts |= {100 + d: texts[d].upper() for d in range(10)}
    texts |= {200 + d: texts[d] + " end" for d in range(20)}
    texts |= {300: None, 301: "", 302: "\n"}
    prints = {d: fingerprint(t) % (1 << 64) for d, t in texts.items()}
    groups = components(set(prints.values()), 3)
    smallest = {v: min(d for d, p in prints.items() if p in g) for g in groups for v in g}
    frame = documents(texts.items())
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(frame).collect()} == {d: smallest[p] for d, p in prints.items()}
    assert {r.doc_id for r in keep_first(frame).collect()} == set(smallest.values())


def test_odd_rows(documents):
    rows = [(None, "a b c d", 1), (None, "a b c d", 2), (7, "w x y z", 3), (7, "w x y z", 4), (9, "w x y z", 5)]
    frame = documents(rows, "fingerprint int")
    assert {tuple(r)[::2] for r in near_duplicate_groups(frame).collect()} == {(None, None), (7, 7), (9, 7)}
    assert sorted(r.fingerprint for r in keep_first(frame).collect()) == [1, 2, 3, 4]
    assert near_duplicate_groups(documents([])).count() == 0
