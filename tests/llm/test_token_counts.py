import numpy as np
import pytest

from feedlake.llm.token_counts import count_tokens


@pytest.mark.parametrize("dtype", ["<u2", ">u2", "<u4"])
def test_documents_across_blocks_and_files(spark, tmp_path, dtype):
    rng = np.random.default_rng(1)
    lengths = rng.choice([0, 1, 3, 40, 500], 200)
    stream = np.concatenate([np.append(rng.integers(3, 60_000, n), 2) for n in lengths] + [[7, 7]]).astype(dtype)
    cuts = [0, 1, 1, 900, 950, 960, len(stream) // 2, len(stream)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        (tmp_path / f"part-{k:05}").write_bytes(stream[a:b].tobytes())
    found = {r.position: (r.n_tokens, r.ended) for r in count_tokens(spark, str(tmp_path), 2, dtype, block=64).collect()}
    assert found == {i: (n, True) for i, n in enumerate(lengths)} | {200: (2, False)}


def test_empty_file(spark, tmp_path):
    (tmp_path / "part-0").write_bytes(b"")
    assert count_tokens(spark, str(tmp_path), 2).count() == 0
