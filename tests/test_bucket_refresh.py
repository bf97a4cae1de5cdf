"""A table kept in step with a bucket by reading only the objects that changed. All objects are made up for the tests."""

import json
import os

import pytest

from feedlake.plans.bucket_refresh import bucket_table, refresh_from_bucket

OLD = 1_600_000_000


@pytest.fixture()
def bucket(tmp_path):
    (tmp_path / "bucket").mkdir()

    def put(name: str, text: str, at: int = OLD) -> None:
        path = tmp_path / "bucket" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(text)
        os.utime(path, (at, at))

    put.root, put.table = str(tmp_path / "bucket"), str(tmp_path / "table")
    return put


def pin(index: int, **fields) -> str:
    return json.dumps({"index": index, "follower_count": "2k", "downloaded": 1, **fields})


def table(spark, bucket) -> dict:
    return {r.object_key: (r["index"], r.follower_count, r.title) for r in bucket_table(spark, bucket.table).collect()}


def changes(spark, bucket, **options) -> dict:
    return {r.object_key: (r.stored, r.readable) for r in refresh_from_bucket(spark, bucket.root, bucket.table, **options).collect()}


def test_only_changed_objects_are_read(spark, bucket):
    for name in ("consumer1.json", "consumer2.json", "consumer3.json", "consumer 4+%.json", "other.json", "sub/consumer5.json"):
        bucket(name, pin(1))
    bucket("consumer6.json", '{"index": 1')
    assert changes(spark, bucket) == {
        **{name: (True, True) for name in ("consumer1.json", "consumer2.json", "consumer3.json", "consumer 4+%.json")},
        "consumer6.json": (True, False),
    }
    assert changes(spark, bucket) == {}
    bucket("consumer1.json", pin(2), OLD + 1)  # same size, new time
    bucket("consumer2.json", pin(1, title="longer"))  # same time, new size
    os.remove(f"{bucket.root}/consumer3.json")
    bucket("consumer6.json", pin(6), OLD + 5)
    bucket("consumer7.json", pin(7))
    assert changes(spark, bucket) == {
        **{f"consumer{n}.json": (True, True) for n in (1, 2, 6, 7)},
        "consumer3.json": (False, False),
    }
    assert table(spark, bucket) == {
        "consumer1.json": (2, 2000, None),
        "consumer2.json": (1, 2000, "longer"),
        "consumer 4+%.json": (1, 2000, None),
        "consumer6.json": (6, 2000, None),
        "consumer7.json": (7, 2000, None),
    }
    bucket("consumer3.json", pin(3))  # a deleted object comes back as it was
    assert changes(spark, bucket) == {"consumer3.json": (True, True)}
    assert table(spark, bucket)["consumer3.json"] == (3, 2000, None)


def test_rewrites_within_the_same_second_are_noticed(spark, bucket):
    import time

    now = int(time.time())
    bucket("consumer1.json", pin(1), now)
    changes(spark, bucket)
    bucket("consumer1.json", pin(2), now)
    assert changes(spark, bucket) == {"consumer1.json": (True, True)}
    assert table(spark, bucket)["consumer1.json"][0] == 2


def test_empty_bucket(spark, bucket):
    assert changes(spark, bucket) == {} and table(spark, bucket) == {}
