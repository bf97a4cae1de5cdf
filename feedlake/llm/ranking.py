"""Ranks documents for search texts by the words they share, with the Best Position Algorithm.

An index holds the corpus in segments, each a few megabytes of documents turned into lists of terms. For a search, every
term gets a list of its documents in order of impact. The lists are read from the top in step, and a document found in one
is looked up in all others at once. So much of a list may be known beyond what was read in order: its best
position is the last one before the first gap. No unseen document scores more than the impacts at the best positions
together, and when that is less than the k-th best score so far, the rest of the lists needn't be read.

Tasks search their own segments and pass on the k best documents of each search text. All statistics come from the whole index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from feedlake.llm.words import batches_of_text, plain_buffer, plain_words, word_hashes, word_spans
from feedlake.session import ensure_checkpoint_dir, run_folder

#: Postings of searched terms that a task ranks at once.
HELD_POSTINGS = 4_000_000

#: Stands for a null doc_id, which thus ranks last among equals.
_NO_ID = np.iinfo(np.int64).max

_SEGMENT = "doc_ids binary, sizes binary, terms binary, starts binary, docs binary, counts binary, n_docs long, n_terms long"


def build_index(documents: DataFrame) -> DataFrame:
    """The terms of all ``documents`` in segments, one to a row, kept in the checkpoint folder.

    A segment has arrays as bytes: its documents' ids and sizes; the hashes of its terms in order, with the start of each
    term's postings; and of every posting the document's place in the segment and how often it has the term.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    columns = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID))).alias("doc_id"), "text")
    return columns.mapInArrow(_segments, _SEGMENT).checkpoint()


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches_of_text(batches):
        data, offsets = plain_buffer(part["text"].to_pylist())
        begin, end, row = word_spans(data, offsets)
        hashes = word_hashes(data, begin, end)
        order = np.lexsort((row, hashes))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        posting = new.copy()
        posting[1:] |= row[1:] != row[:-1]
        at = np.flatnonzero(posting)
        terms = np.flatnonzero(new[at])
        sizes = np.bincount(row, minlength=part.num_rows)
        arrays = (
            part["doc_id"].to_numpy(),
            sizes,
            hashes[at[terms]],
            np.append(terms, len(at)),
            row[at].astype(np.int32),
            np.diff(at, append=len(row)).astype(np.int32),
        )
        names = _SEGMENT.replace(" binary", "").replace(" long", "").split(", ")
        yield pa.record_batch([*(pa.array([a.tobytes()], pa.binary()) for a in arrays), pa.array([int((sizes > 0).sum())]), pa.array([len(row)])], names)


def _postings(segment: dict, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last posting of each wanted term in a segment; the same number twice for a term that it lacks."""
    terms, starts = np.frombuffer(segment["terms"], np.uint64), np.frombuffer(segment["starts"], np.int64)
    at = np.searchsorted(terms, wanted)
    has = np.append(terms, np.uint64(0))[at] == wanted
    has &= at < len(terms)
    return starts[at * has], starts[(at + 1) * has]


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``last``, one range after another."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ImpactLists:
    """The postings of some terms, in order of impact for reading and by document for direct access."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        keys = term * n_docs + doc
        by_doc = np.argsort(keys, kind="stable")
        self.n_docs, self.keys, self.impact = n_docs, keys[by_doc], impact[by_doc]
        term = term[by_doc]
        # A term's postings lie between the same two numbers in both orders.
        self.starts = np.searchsorted(term, np.arange(n_terms + 1))
        self.ranked = np.lexsort((-self.impact, term))
        self.place = np.empty_like(self.ranked)
        self.place[self.ranked] = np.arange(len(term))

    def best(self, terms: np.ndarray, k: int, limit: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores, among them all of the ``k`` best that don't score below ``limit``."""
        terms = terms[self.starts[terms + 1] > self.starts[terms]]
        first, last = self.starts[terms], self.starts[terms + 1]
        docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if not len(terms):
            return docs[0], scores[0]
        ends = np.cumsum(last - first)
        begins = ends - (last - first)
        seen, scored = np.zeros(ends[-1], bool), np.zeros(self.n_docs, bool)
        read, step = first, 8
        while (read < last).any():
            upto = np.minimum(read + step, last)
            found = np.unique(self.keys[self.ranked[_ranges(read, upto)]] % self.n_docs)
            found = found[~scored[found]]
            scored[found] = True
            wanted = terms[:, None] * self.n_docs + found
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            has = self.keys[at] == wanted
            docs.append(found)
            scores.append(np.where(has, self.impact[at], 0).sum(axis=0))
            seen[((begins - first)[:, None] + self.place[at])[has]] = True
            gap = np.minimum.reduceat(np.where(seen, len(seen), np.arange(len(seen))), begins)
            gap = np.minimum(gap, ends) - begins + first
            # A list without a gap has no unseen document, so it adds nothing.
            bound = np.where(gap < last, self.impact[self.ranked[gap - 1]], 0).sum()
            so_far = np.concatenate(scores)
            if len(so_far) >= k:
                limit = max(limit, np.partition(so_far, -k)[-k])
            if bound < limit:
                break
            read, step = np.maximum(upto, gap), step * 2
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        near = (scores >= limit) & (scores > 0)
        return docs[near], scores[near]


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50, items_per_pass: int = 2000) -> DataFrame:
    """Each item's ``k`` best documents: item_id, rank from 1, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case; nulls have none. A document's
    score sums, over the different terms of the item that it holds, the term's weight, which falls with the number of
    documents that have it, times an impact that grows with its occurrences and falls with the document's length.
    All is computed in whole numbers. Equal scores rank by ``doc_id``, null last; documents with score 0 don't appear.

    Every row of ``documents`` is a document of its own, also where ids repeat. Rows of ``items`` that share an id are one
    item with the terms of all. Items reach the tasks in passes of ``items_per_pass``; each pass reads the index, not the texts.
    """
    spark = documents.sparkSession
    index = build_index(documents)
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    wanted = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.array_join(F.collect_list("text"), " ").alias("text")).toLocalIterator()
    folder = run_folder(spark, "ranking")
    for n in count():
        some = list(islice(wanted, items_per_pass))
        if n and not some:
            return spark.read.parquet(*(f"{folder}/{i}" for i in range(n)))
        _search(index, some, k, n_docs, n_terms).write.parquet(f"{folder}/{n}")


def _hashes(terms: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b" ".join(terms), np.uint8)
    begin, end, _ = word_spans(data, np.array([0, len(data)]))
    return word_hashes(data, begin, end)


def _search(index: DataFrame, items: list[Row], k: int, n_docs: int, n_terms: int) -> DataFrame:
    """One pass: the ``k`` best documents for each of ``items``."""
    spark = index.sparkSession
    texts = [_hashes(sorted(set(plain_words(item.text)))) for item in items]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts]))
    searched = spark.sparkContext.broadcast(terms)

    def having(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(searched.value), np.int64)
        for batch in batches:
            for segment in batch.to_pylist():
                first, last = _postings(segment, searched.value)
                total += last - first
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["term", "docs"])

    frequency = np.zeros(len(terms), np.int64)
    counted = index.select("terms", "starts").mapInArrow(having, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    frequency[counted["term"].to_numpy()] = counted["docs"].to_numpy()
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)
    query = spark.sparkContext.broadcast((weights, [np.searchsorted(terms, t) for t in texts]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = query.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        held: list[tuple[np.ndarray, ...]] = []

        def rank() -> None:
            ids, term, doc, impact = (np.concatenate(c) for c in zip(*held, strict=True))
            held.clear()
            lists = ImpactLists(term, doc, impact, len(weights), len(ids))
            for n, (names, scores) in enumerate(best):
                docs, more = lists.best(wanted[n], k, scores[-1] if len(scores) == k else 0)
                best[n] = _first(np.append(names, ids[docs]), np.append(scores, more), k)

        for batch in batches:
            for segment in batch.to_pylist():
                ids, sizes = np.frombuffer(segment["doc_ids"], np.int64), np.frombuffer(segment["sizes"], np.int64)
                first, last = _postings(segment, searched.value)
                at = _ranges(first, last)
                doc, n = np.frombuffer(segment["docs"], np.int32)[at], np.frombuffer(segment["counts"], np.int32)[at].astype(np.int64)
                term = np.repeat(np.arange(len(first)), last - first)
                length = 50 + 50 * sizes * n_docs // max(n_terms, 1)
                impact = 1_000_000_000 * n // (1000 * n + 20 * length[doc]) * weights[term]
                held.append((ids, term, doc + sum(len(h[0]) for h in held), impact))
                if sum(len(h[1]) for h in held) > HELD_POSTINGS:
                    rank()
        if held:
            rank()
        item = np.repeat(np.arange(len(best)), [len(s) for _, s in best])
        yield pa.record_batch([pa.array(item), *(pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in ([b[0] for b in best], [b[1] for b in best]))], ["item", "doc_id", "score"])

    found = index.select("doc_ids", "sizes", "terms", "starts", "docs", "counts").mapInArrow(search, "item long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(n, item.item_id) for n, item in enumerate(items)], "number long, item_id long")
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), F.col("item") == F.col("number")).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(int(_NO_ID))).alias("doc_id"), "score"
    )
