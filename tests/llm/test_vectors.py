import numpy as np
import pytest

from feedlake.llm.vectors import distance_bounds, encode, nearest, rotation


def exact(rows, queries, k):
    """Ranked neighbours by brute force."""
    for q, x in queries:
        ranked = sorted((float(np.sqrt(((np.array(v, float) - np.array(x, float)) ** 2).sum())), i) for i, v in rows if i != q)
        yield from ((q, n + 1, i, d) for n, (d, i) in enumerate(ranked[:k]))


@pytest.mark.parametrize("per_pass", [1024, 7])
def test_finds_the_nearest(spark, per_pass):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(1500, 24)).astype(np.float32)
    data[300:500] = data[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(None, [1.0] * 24), (5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] + [1.0] * 23), (5400, [float("inf")] * 24), (5500, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").repartition(5)
    found = nearest(frame, frame.where("vec_id % 100 = 0"), 10, queries_per_pass=per_pass).collect()
    wanted = list(exact(rows, [r for r in rows if r[0] % 100 == 0], 10))
    truth = {(q, i) for q, _, i, _ in wanted}
    assert len(found) == len(wanted) and len({(r.query_id, r.vec_id) for r in found} & truth) >= 0.99 * len(truth)
    distance = {(q, r): d for q, r, _, d in wanted}
    assert sum(r.score == pytest.approx(distance[r.query_id, r["rank"]], abs=1e-12) for r in found) >= 0.99 * len(found)
    assert [(r["rank"], r.vec_id) for r in sorted(found) if r.query_id == 0] == [(n + 1, 300 + n) for n in range(10)]


def test_bounds_hold():
    rng = np.random.default_rng(2)
    data, queries, turn = rng.normal(size=(500, 64)), rng.normal(size=(50, 64)), rotation(64)
    centre = data.mean(axis=0)
    least, most = distance_bounds(*encode(data, centre, turn), (queries - centre) @ turn.T, 3.0)
    true = ((queries[:, None] - data) ** 2).sum(axis=2)
    assert ((least <= true) & (true <= most)).mean() > 0.995
    assert (most - least).mean() < true.mean()


def test_few_or_no_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    pair = frame([(0, [1.0, 0.0]), (1, [1.0, 2.0])])
    assert [tuple(r) for r in nearest(pair, pair.where("vec_id = 0")).collect()] == [(0, 1, 1, 2.0)]
    assert nearest(frame([]), frame([])).count() == 0
    assert nearest(pair.limit(1), pair.limit(1)).count() == 0
