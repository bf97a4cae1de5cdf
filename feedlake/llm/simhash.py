"""SimHash fingerprints of texts and the groups that near-equal fingerprints form.

Candidates come from covering locality-sensitive hashing. Every bit position gets a label of
radius + 1 bits. A table, one for each non-zero vector of that length, keeps the positions whose label
has an odd product with the vector and hashes fingerprints by these bits alone. Two fingerprints that
differ in at most ``radius`` positions give that many equations, too few to rule out every vector, so some
table keeps none of the differing positions and puts the pair in one bucket. No close pair is missed.

Equal fingerprints are one entry. A crowded bucket is split by the same construction over the positions
its table ignores. Its members can then differ in about 14 positions only, which bounds their number,
whatever the size of the corpus. Within a bucket, only the links that join two groups are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlake.session import ensure_checkpoint_dir

#: Hashes whose bits are counted at once.
_SLICE = 1 << 15


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text. A bit is set if it is set in over half of the shingles' hashes.

    Words are lower-cased (A-Z) runs of characters other than ASCII white space. Shingles are runs of
    ``shingle`` words, repeats included; a shorter text is one shingle. Without words the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle, len(words)))), strict=False)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _SLICE):
        part = hashes[k : k + _SLICE].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The BIGINT fingerprint of every text of a column."""

    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(of_batch, "long")(text)


def covering_masks(radius: int, bits: int = (1 << 64) - 1) -> list[int]:
    """Bit masks over the set positions of ``bits``. For any ``radius`` of these positions, some mask has none."""
    vectors = range(1, 1 << (radius + 1))
    positions = [p for p in range(64) if bits >> p & 1]
    label = {p: vectors[k % len(vectors)] for k, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (label[p] & v).bit_count() & 1) for v in vectors]


def near_duplicate_groups(documents: DataFrame, radius: int = 3, shingle: int = 3, crowded: int = 1000) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, its BIGINT ``fingerprint`` and its group's ``component_id``.

    Fingerprints that differ in at most ``radius`` bits are linked, and groups are all that links reach.
    ``component_id`` is the smallest ``doc_id`` of the group; null ids count only if there is no other. Texts
    without words, nulls included, share fingerprint 0. ``crowded`` is the bucket size above which buckets
    are split; it changes the work, not the result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    labels = _settle(_links(distinct.select("fingerprint"), radius, crowded))
    rooted = distinct.join(labels, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(documents: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` is the smallest of their near-duplicate group. Rows that repeat
    this id are the same document and stay, as do those of a group without any id."""
    groups = near_duplicate_groups(documents, radius, shingle)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    return documents.join(first, documents["doc_id"].eqNullSafe(first["first"]), "left_semi")


def _links(distinct: DataFrame, radius: int, crowded: int) -> DataFrame:
    """Links (a, b) between fingerprints at most ``radius`` bits apart, enough to join all that are."""
    masks = covering_masks(radius)
    every = (1 << 64) - 1
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")
    masked = lambda mask: F.col("fingerprint").bitwiseAND(signed(mask))
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*map(masked, masks))).alias("table", "key"))
    shared = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    # In a crowded bucket the key gains the bits of a second family of masks.
    finer = [F.array(*[masked(m | extra) for extra in covering_masks(radius, every & ~m)]) for m in masks]
    split = F.when(F.col("members") <= crowded, F.array("key")).otherwise(F.element_at(F.array(*finer), F.col("table") + 1))
    buckets = keyed.join(shared, ["table", "key"]).select(
        "fingerprint", "table", (F.col("members") > crowded).alias("fine"), F.posexplode(split).alias("part", "key")
    )
    order = ["table", "fine", "part", "key"]
    ordered = buckets.repartition(*order).sortWithinPartitions(*order, "fingerprint")
    return ordered.mapInArrow(lambda batches: _link_buckets(batches, order, radius), "a long, b long").distinct()


def _link_buckets(batches: Iterator[pa.RecordBatch], order: list[str], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of an ordered stream. Only a bucket that a batch leaves open is held over."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        keys = np.stack([table[c].to_numpy().astype(np.int64) for c in order])
        cuts = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1
        end = cuts[-1] if len(cuts) else 0
        held = table.slice(end)
        yield _link_runs(table["fingerprint"].to_numpy()[:end], np.append(0, cuts)[: len(cuts)], radius)
    if held is not None:
        yield _link_runs(held["fingerprint"].to_numpy(), np.zeros(1, np.int64), radius)


def _link_runs(prints: np.ndarray, starts: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links that join the close members of every run of ``prints``, without links inside a joined group."""
    found = []
    for a, b in zip(starts, np.append(starts, len(prints))[1:], strict=True):
        run, group = prints[a:b], np.arange(b - a)
        for k in range(1, b - a):
            close = np.flatnonzero(np.bitwise_count((run[:k] ^ run[k]).view(np.uint64)) <= radius)
            joined, at = np.unique(group[close], return_index=True)
            found += [(run[k], run[close[i]]) for i in at]
            if len(joined):
                group[k] = joined[0]
            if len(joined) > 1:
                group[:k][np.isin(group[:k], joined)] = joined[0]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _settle(links: DataFrame) -> DataFrame:
    """(fingerprint, root) for all that have links; root is the smallest fingerprint that links reach.

    Each round, a node takes the smallest root among its neighbours' and its own, and then that root's
    root, so long chains settle in few rounds.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    roots = both.groupBy(F.col("a").alias("fingerprint")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        near = both.join(roots, both["b"] == roots["fingerprint"]).groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near, roots["fingerprint"] == near["a"]).select(
            "fingerprint", F.col("root").alias("old"), F.least("root", "near").alias("step")
        )
        jump = roots.select(F.col("fingerprint").alias("step"), F.col("root").alias("jump"))
        moved = step.join(jump, "step").select("fingerprint", "old", F.least("step", "jump").alias("root")).checkpoint()
        roots = moved.select("fingerprint", "root")
        if moved.where("root < old").isEmpty():
            return roots
