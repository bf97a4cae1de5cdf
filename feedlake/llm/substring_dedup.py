"""Removes long passages that repeat an earlier one, word for word, anywhere in a corpus.

Anchors find the repeats. Every text is cut into non-overlapping reference blocks of half a window,
so each full window holds at least one whole block. Rolling runs of the same length probe the blocks:
a run that equals a reference block and occurs more than once marks a possible repeat. Only windows
around such anchors are compared in full, and of equal windows the earliest keeps its words.
Overlapping repeated windows join into maximal repeats.

Texts are grouped into chunks of bounded size. A chunk asks about its distinct runs in packed
messages, one for each range of hashes, and gets one bit back for every run. Within a chunk equal
runs are one entry, so a passage that a third of all documents share costs one entry per chunk, not
one per document. Texts are shuffled once; all three steps read the same exchange.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from feedlake.llm.words import mix, text_buffer, window_hashes, without_words, word_hashes, word_spans

_ASK = "chunk long, bucket long, step int, hashes binary, flags binary, docs binary, starts binary"
_REPLY = "chunk long, bucket long, step int, bits binary"


def remove_repeats(documents: DataFrame, window: int = 20, chunk_bytes: int = 8 << 20) -> DataFrame:
    """``documents`` without the words of repeated passages, plus ``n_words`` and ``n_removed``.

    Words are runs of characters other than space, tab and line ends; a null text has none and stays
    null. A word goes if it lies in any run of ``window`` words that also starts earlier: in a document
    with a smaller ``doc_id``, or further ahead in the same one. Runs are judged on the texts as given.
    A null ``doc_id`` counts as the largest. Rows that share a ``doc_id`` and a position are equally
    early, so neither loses words to the other. Kept words keep the white space after them. Columns
    named like the new ones are replaced; all others pass through.

    ``chunk_bytes`` is the amount of text that a task holds at once, beyond one document.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    spark = documents.sparkSession
    kept = documents.drop("n_words", "n_removed")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(math.ceil(size / chunk_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = kept.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), F.struct("*").alias("doc"))

    anchors = texts.groupBy("chunk").applyInArrow(lambda key, t: _ask_anchors(key, t, window, chunks), _ASK)
    anchored = anchors.groupBy("bucket").applyInArrow(_find_anchors, _REPLY)
    repeats = (
        texts.groupBy("chunk")
        .cogroup(anchored.groupBy("chunk"))
        .applyInArrow(lambda key, t, replies: _ask_windows(key, t, replies, window, chunks), _ASK)
    )
    replies = anchored.unionByName(repeats.groupBy("bucket").applyInArrow(_find_earliest, _REPLY))
    schema = StructType([*kept.schema.fields]).add("n_words", LongType()).add("n_removed", LongType())
    return (
        texts.groupBy("chunk")
        .cogroup(replies.groupBy("chunk"))
        .applyInArrow(lambda key, t, r: _cut(t, r, window, chunks), schema)
    )


class _Chunk:
    """The words of a chunk's texts and the hashes of its runs, the same each time it is read."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        docs = table.column("doc").combine_chunks()
        self.docs = docs.flatten() if len(docs) else []
        self.names = [docs.type.field(i).name for i in range(docs.type.num_fields)]
        ids = docs.field("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max)
        self.texts = docs.field("text")
        self.data, self.offsets = text_buffer(self.texts)
        self.starts, self.ends, self.row = word_spans(self.data, self.offsets)
        self.counts = np.bincount(self.row, minlength=len(ids))
        self.place = np.arange(len(self.row)) - (np.cumsum(self.counts) - self.counts)[self.row]
        self.doc = ids.to_numpy(zero_copy_only=False)[self.row]
        self.words = word_hashes(self.data, self.starts, self.ends)
        self.window, self.buckets = window, np.uint64(buckets)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word of every run inside one document, its hash and its bucket. The bucket comes from
        bits that the hash does not determine, so it lengthens the comparison."""
        n = max(len(self.words) - length + 1, 0)
        at = np.flatnonzero(self.row[:n] == self.row[len(self.row) - n :])
        raw = window_hashes(self.words, length)[at]
        return at, mix(raw), mix(window_hashes(self.words[::-1], length)[::-1][at] ^ np.uint64(length)) % self.buckets

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words of the half-window runs, the distinct keys (bucket, 32-bit hash) and each run's key."""
        at, hashes, buckets = self.runs(self.window // 2)
        keys, inverse = np.unique((buckets << np.uint64(32)) | (hashes >> np.uint64(32)), return_inverse=True)
        return at, keys, inverse

    def candidates(self, replies: pa.Table) -> tuple[np.ndarray, ...]:
        """Windows that hold an anchor, in order of bucket, hash and place: first word, hash, bucket, and
        whether the window is the chunk's earliest with this hash."""
        at, keys, inverse = self.anchors()
        hit = np.zeros(len(self.words) + 1, np.int64)
        hit[at + 1] = _bits(replies, 1, len(keys))[inverse]
        hit = np.cumsum(hit)
        at, hashes, buckets = self.runs(self.window)
        near = hit[at + self.window - self.window // 2 + 1] > hit[at]
        at, hashes, buckets = at[near], hashes[near], buckets[near]
        order = np.lexsort((self.place[at], self.doc[at], hashes, buckets))
        at, hashes, buckets = at[order], hashes[order], buckets[order]
        return at, hashes, buckets, _changes(buckets, hashes)


def _changes(*sorted_keys: np.ndarray) -> np.ndarray:
    """True where a row's keys differ from the row's before."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return new


def _bits(replies: pa.Table, step: int, n: int) -> np.ndarray:
    """The answers to a chunk's questions of one step, in the order they were asked."""
    rows = sorted((r for r in replies.to_pylist() if r["step"] == step), key=lambda r: r["bucket"])
    # A message's answer starts with its number of entries, because packed bits fill whole bytes.
    parts = [np.unpackbits(np.frombuffer(r["bits"], np.uint8, offset=8), count=int.from_bytes(r["bits"][:8], "little")) for r in rows]
    bits = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    if len(bits) != n:
        raise ValueError("a chunk was not read as before; doc_id and text must be the same on every read")
    return bits.astype(bool)


def _messages(key: tuple, step: int, buckets: np.ndarray, hashes: np.ndarray, **packed: np.ndarray) -> pa.Table:
    """One row for each bucket that ``buckets``, in ascending order, names."""
    cuts = np.flatnonzero(_changes(buckets))
    spans = list(zip(cuts, np.append(cuts, len(buckets))[1:], strict=True))
    pack = lambda name: [packed[name][a:b].tobytes() if name in packed else None for a, b in spans]
    return pa.table(
        {
            "chunk": pa.array([key[0].as_py()] * len(spans), pa.int64()),
            "bucket": pa.array(buckets[cuts].astype(np.int64)),
            "step": pa.array([step] * len(spans), pa.int32()),
            "hashes": pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
        }
        | {name: pa.array(pack(name), pa.binary()) for name in ("flags", "docs", "starts")}
    )


def _reply(table: pa.Table, step: int, sizes: np.ndarray, answer: np.ndarray) -> pa.Table:
    ends = np.cumsum(sizes)
    bits = [int(n).to_bytes(8, "little") + np.packbits(answer[e - n : e]).tobytes() for n, e in zip(sizes, ends, strict=True)]
    return pa.table(
        {"chunk": table["chunk"], "bucket": table["bucket"], "step": pa.array([step] * len(bits), pa.int32()), "bits": pa.array(bits, pa.binary())}
    )


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _ask_anchors(key: tuple, table: pa.Table, window: int, buckets: int) -> pa.Table:
    """A chunk's distinct probes. Flag 1: it is a reference block here. Flag 2: it occurs here repeatedly."""
    chunk = _Chunk(table, window, buckets)
    at, keys, inverse = chunk.anchors()
    flags = (np.bincount(inverse, minlength=len(keys)) > 1).astype(np.uint8) * 2
    flags[inverse[chunk.place[at] % (window // 2) == 0]] |= 1
    return _messages(key, 1, keys >> np.uint64(32), keys.astype(np.uint32), flags=flags)


def _find_anchors(key: tuple, table: pa.Table) -> pa.Table:
    """Which probes equal a reference block of any chunk and occur more than once."""
    hashes, flags = _column(table, "hashes", np.uint32), _column(table, "flags", np.uint8)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    block, often = np.zeros(len(counts), bool), counts > 1
    block[inverse[flags & 1 > 0]] = True
    often[inverse[flags & 2 > 0]] = True
    sizes = np.array([len(x) // 4 for x in table["hashes"].to_pylist()])
    return _reply(table, 1, sizes, (block & often)[inverse])


def _ask_windows(key: tuple, table: pa.Table, replies: pa.Table, window: int, buckets: int) -> pa.Table:
    """A chunk's distinct windows around anchors, each with the earliest place where it starts here."""
    if not table.num_rows:
        return _messages(key, 2, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    chunk = _Chunk(table, window, buckets)
    at, hashes, found, first = chunk.candidates(replies)
    at = at[first]
    return _messages(key, 2, found[first], hashes[first], docs=chunk.doc[at], starts=chunk.place[at])


def _find_earliest(key: tuple, table: pa.Table) -> pa.Table:
    """Which windows start nowhere earlier than where the asking chunk has them."""
    hashes, docs, starts = (_column(table, n, k) for n, k in (("hashes", np.uint64), ("docs", np.int64), ("starts", np.int64)))
    order = np.lexsort((starts, docs, hashes))
    group = np.cumsum(_changes(hashes[order])) - 1
    lead = order[np.flatnonzero(_changes(group))][group] if len(order) else order
    earliest = np.zeros(len(order), bool)
    earliest[order] = (docs[order] == docs[lead]) & (starts[order] == starts[lead])
    return _reply(table, 2, np.array([len(x) // 8 for x in table["hashes"].to_pylist()]), earliest)


def _cut(table: pa.Table, replies: pa.Table, window: int, buckets: int) -> pa.Table:
    """The chunk's rows, without the words of windows that start earlier elsewhere."""
    chunk = _Chunk(table, window, buckets)
    at, hashes, found, first = chunk.candidates(replies)
    group, lead = np.cumsum(first) - 1, at[first]
    earliest = _bits(replies, 2, len(lead))
    same = (chunk.doc[at] == chunk.doc[lead[group]]) & (chunk.place[at] == chunk.place[lead[group]])
    late = at[~(earliest[group] & same)]
    edges = np.zeros(len(chunk.words) + 1, np.int64)
    np.add.at(edges, late, 1)
    np.add.at(edges, late + window, -1)
    gone = np.cumsum(edges[:-1]) > 0
    removed = np.bincount(chunk.row[gone], minlength=len(chunk.counts))

    texts = without_words(chunk.texts, chunk.data, chunk.offsets, chunk.starts, chunk.row, gone)
    columns = [texts if name == "text" else column for name, column in zip(chunk.names, chunk.docs, strict=True)]
    return pa.Table.from_arrays([*columns, pa.array(chunk.counts), pa.array(removed)], names=[*chunk.names, "n_words", "n_removed"])
