"""Nearest-neighbour search over one-bit codes of randomly rotated vectors.

A vector is centred, scaled to length one and rotated at random; its code is the sign of each component, packed
into bits, with two correction scalars. From these the inner product with a query is estimated without bias, and the
error has a known bound. Only vectors whose smallest possible distance is within the best distances so far
are measured in full, so the codes decide which vectors to rerank and the distances returned are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import ensure_checkpoint_dir

#: Vectors that are compared with a block of queries at once.
_ROWS = 1024

_CODED = "vec_id long, vector array<double>, code binary, length double, fit double"
_NEAR = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """(``vec_id``, ``vector``) of the rows that can be compared: with an id, no null or non-finite component, not
    all zero, and as many components as most rows have."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select("vec_id", vector.alias("vector")).where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = valid.agg(F.mode(F.size("vector"), True)).first()[0]
    return valid.where(F.size("vector") == F.lit(usual))


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance from the centre, and how well the signs fit: their inner product with the vector."""
    moved = vectors - centre
    length = np.linalg.norm(moved, axis=1)
    turned = moved @ turn.T / np.where(length > 0, length, 1)[:, None]
    fit = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, fit


def distance_bounds(codes: np.ndarray, length: np.ndarray, fit: np.ndarray, queries: np.ndarray, sure: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance of each centred and rotated query to each coded vector. ``sure`` is the
    number of standard deviations of the estimate that the bounds allow for."""
    size = queries.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    far = np.linalg.norm(queries, axis=1)
    fit = np.maximum(fit, 1e-6)
    inner = queries.astype(np.float32) @ signs.T / fit
    error = sure * np.sqrt(np.maximum(1 - fit**2, 0) / max(size - 1, 1)) / fit * far[:, None]
    base = far[:, None] ** 2 + length**2
    return base - 2 * length * (inner + error) - 1e-5 * base, base - 2 * length * (inner - error) + 1e-5 * base


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, sure: float = 3.0, queries_per_pass: int = 1024) -> DataFrame:
    """Each query's ``k`` nearest rows of ``vectors`` by Euclidean distance: query_id, rank from 1, vec_id, score.

    Both inputs have ``vec_id`` and ``embedding``; ``usable`` says which rows take part. Rows with the query's own id
    are not its neighbours. Equal distances rank by ``vec_id``. If a query id repeats, one of its rows is searched for.
    All vectors are coded once. Queries reach the tasks in passes of ``queries_per_pass``.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    valid = usable(vectors)
    parts = valid.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.avg("x").alias("x")).orderBy("place")
    centre = np.array([r.x for r in parts.collect()])
    turn = rotation(len(centre)) if len(centre) else np.zeros((0, 0))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                bits, length, fit = encode(np.stack(batch["vector"]), centre, turn)
                yield batch.assign(code=[b.tobytes() for b in bits], length=length, fit=fit)

    index = valid.mapInPandas(code, _CODED).checkpoint()
    wanted = usable(queries).dropDuplicates(["vec_id"]).toLocalIterator()
    found = spark.createDataFrame([], _NEAR)
    while some := list(islice(wanted, queries_per_pass)):
        block = spark.sparkContext.broadcast((np.array([q.vec_id for q in some]), np.array([q.vector for q in some])))
        found = found.unionByName(index.mapInPandas(lambda batches, block=block: _search(batches, *block.value, centre, turn, k, sure), _NEAR))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _search(batches: Iterator[pd.DataFrame], ids: np.ndarray, queries: np.ndarray, centre, turn, k: int, sure: float) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of a task's vectors for every query."""
    turned = (queries - centre) @ turn.T
    best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ids]
    for batch in batches:
        for part in (batch.iloc[a : a + _ROWS] for a in range(0, len(batch), _ROWS)):
            vectors, own = np.stack(part["vector"]), part["vec_id"].to_numpy()
            codes = np.frombuffer(b"".join(part["code"]), np.uint8).reshape(len(part), -1)
            least, most = distance_bounds(codes, part["length"].to_numpy(), part["fit"].to_numpy(), turned, sure)
            for q, (scores, names) in enumerate(best):
                other = own != ids[q]
                if len(scores) == k:
                    limit = scores[-1] ** 2
                else:  # until there are k distances, the k-th greatest possible one is the limit
                    bounds = most[q][other]
                    limit = np.partition(bounds, k - 1)[k - 1] if len(bounds) >= k else np.inf
                near = np.flatnonzero((least[q] <= limit) & other)
                if len(near):
                    scores = np.append(scores, np.sqrt(((vectors[near] - queries[q]) ** 2).sum(axis=1)))
                    names = np.append(names, own[near])
                    order = np.lexsort((names, scores))[:k]
                    best[q] = scores[order], names[order]
    yield pd.DataFrame(
        {
            "query_id": np.repeat(ids, [len(s) for s, _ in best]),
            "vec_id": np.concatenate([n for _, n in best] or [np.zeros(0, np.int64)]),
            "score": np.concatenate([s for s, _ in best] or [np.zeros(0)]),
        }
    )
